"""Prepare text for training language models: extract, filter, deduplicate, redact and pack it."""
