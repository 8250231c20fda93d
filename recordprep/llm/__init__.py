"""Operators for preparing text corpora: scoring, tokenizing, filtering,
deduplicating and archiving documents."""
