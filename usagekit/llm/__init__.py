"""Operators for preparing text corpora: archives, tokens, scoring, filtering and deduplication."""
