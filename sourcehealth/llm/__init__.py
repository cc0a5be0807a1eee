"""Preparation of text corpora for training language models: filters, deduplication, packing, tokenising, search."""
