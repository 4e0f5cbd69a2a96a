"""Structured Streaming jobs that keep published tables up to date.

Late or duplicate fetches can arrive after any delay, so no watermark could evict state without dropping
or duplicating rows. The jobs store their state in their published tables instead, and merge every
micro-batch idempotently. This gives exactly-once semantics across restarts and keeps the executors
stateless.

Each ``start_*`` function returns the running query. By default it processes all available data and
stops; with ``every="5 minutes"`` it keeps running on that trigger interval.
"""
