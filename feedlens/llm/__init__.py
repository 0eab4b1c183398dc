"""Operators that prepare raw text for training: filtering, deduplication and tokenization."""
