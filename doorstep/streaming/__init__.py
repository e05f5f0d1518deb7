"""Structured Streaming jobs.

These jobs never drop late messages, which rules out watermarks. To avoid an unbounded state store,
each job keeps its state in partitioned tables and merges each micro-batch into the affected
partitions. Every merge is atomic and idempotent, so a job can be stopped at any time and restarted
on the same folder without losing or duplicating rows.
"""
