"""Structured Streaming forms of delivery ingestion and its live outputs."""
