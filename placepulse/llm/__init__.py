"""Operators for preparing text corpora: search, deduplication, privacy, quality, tokens, language and mixing."""
