"""Batch jobs that write data: exports, curated table refreshes, merges and backfills."""
