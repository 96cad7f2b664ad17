"""Streaming jobs that update tables incrementally, with exactly-once semantics across restarts.

Late data is never dropped, so there are no watermarks. Without them, Spark's state store would grow
without bound, so these jobs keep their state in warehouse tables instead and read only the batches,
days or customers affected by each micro-batch.
"""
