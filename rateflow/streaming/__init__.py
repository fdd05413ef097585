"""Structured Streaming jobs that incrementally update stored tables.

These jobs accept arbitrarily late data, so no watermark could safely evict entries from a state store. State is
kept in the tables instead. Each micro-batch appends its partial aggregates or upserts only the keys it affects,
so write volume doesn't grow with the history. Every write is either deduplicated by batch id or idempotent,
which gives each job exactly-once semantics.
"""
