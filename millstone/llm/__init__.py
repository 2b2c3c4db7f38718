"""Preparation of language-model training text: cleaning, deduplication, packing."""
