"""Operators for preparing text corpora: filtering, deduplication, extraction, mixing."""
