"""Structured Streaming jobs that resume after a restart without data loss or duplicates."""
