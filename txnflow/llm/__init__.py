"""Prepare a text corpus for training language models: filter, deduplicate, tokenize and pack."""
