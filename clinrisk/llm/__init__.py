"""Preparation of text corpora for language models: filters, duplicates, tokens, packing and search."""
