"""Corpus preprocessing for LLM training: filtering, scanning, deduplication and tokenization."""
