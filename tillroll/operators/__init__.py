"""Reusable DataFrame operators: size-checked broadcast, top-k per group, profiling."""
