"""Data sources and sinks: databases, document stores, topics, CSV directories and tables."""
