"""Operators that prepare text corpora for training: duplicates, filters, mixing and packing."""
