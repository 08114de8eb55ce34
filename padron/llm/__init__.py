"""Preparation of training text: deduplication, filtering, mixing, tokenisation and vector search."""
