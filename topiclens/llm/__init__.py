"""Operators that prepare text for training language models: filter, deduplicate, tokenize, pack."""
