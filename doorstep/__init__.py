"""Spark jobs that ingest, clean and analyse delivery service data."""

__version__ = "0.1.0"
