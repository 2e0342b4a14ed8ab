"""Structured Streaming over landed snapshot files: exactly-once ingest into
the readings table, running aggregates kept in checkpointed state, and
running reports of broken files and unknown ids."""

__all__ = [
]
