"""Whole jobs: the multi-table backfill, its summary, resume and verification."""
