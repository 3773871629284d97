"""Structured Streaming jobs: loads that append without repeats, and live counters.

All of them run ``foreachBatch`` sinks whose writes are idempotent per batch,
with progress in a checkpoint folder, so a stopped query restarted on the
same checkpoint neither loses nor repeats rows.
"""
