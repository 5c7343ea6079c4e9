"""Structured Streaming jobs: continuous trip ingest, live trip and lineitem aggregates,
order change application, and exactly-once incremental file loads.

All jobs keep their progress and aggregation state in a checkpoint folder, so a stopped job
restarts where it left off; sinks are either Spark's exactly-once file sink or per-batch
writes that a replayed batch simply repeats.
"""
