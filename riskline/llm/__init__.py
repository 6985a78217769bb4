"""Operators that prepare text for language-model training: cleaning, deduplication, scans and packing."""
