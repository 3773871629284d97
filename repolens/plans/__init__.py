"""Whole jobs that write: loads, registration, compaction, deletion, exports and team requests."""
