"""Data quality checks for the raw feeds and the effects of cleaning.

Each check is a DataFrame transformation, followed by an entry point that takes a SparkSession and
the raw data directory.
"""
