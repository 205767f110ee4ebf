"""Preparation of training text: cleaning, deduplication, mixing, packing and search."""
