"""Structured Streaming forms of the jobs.

Sinks are written per micro-batch into a folder named after the batch id with
overwrite, so a batch replayed after a failure replaces its own output and a restart
from the checkpoint never counts a row twice. State that must outlive a batch lives
either in Spark's state store (applyInPandasWithState) or in those sink tables.
"""
