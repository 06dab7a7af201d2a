"""Structured Streaming jobs. Each run processes the files that arrived since the previous run, then terminates."""
