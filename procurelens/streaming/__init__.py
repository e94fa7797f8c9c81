"""Structured Streaming jobs that keep cleaned and derived tables current as records land."""
