"""Structured Streaming versions of the review measures, listing merges and sync-error alerts."""
