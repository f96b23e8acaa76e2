"""Structured Streaming jobs: keep tables current while feed records arrive."""
