"""Tests for queries against their DuckDB reference SQL, on sample and edge-case tables."""
