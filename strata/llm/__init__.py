"""Preparation of text corpora for training language models: extraction,
archives, de-duplication, scoring, counting, search, filtering, packing."""
