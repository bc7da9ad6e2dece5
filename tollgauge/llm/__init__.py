"""Preparation of text for training language models: cleaning, deduplication, tokens and shards."""
