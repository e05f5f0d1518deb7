"""Analytical reports built on the cleaned feeds.

Each report is a DataFrame transformation, followed by an entry point that takes a SparkSession and
the raw data directory.
"""
