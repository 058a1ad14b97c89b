"""Jobs that clean, deduplicate, measure and pack text collections for training language models."""
