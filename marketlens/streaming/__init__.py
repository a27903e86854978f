"""Structured Streaming jobs: order ingest and statement/session log monitoring.

Every job reads files as they arrive with a declared schema, keeps its progress in a
checkpoint folder (restart resumes where it stopped) and writes its results so that a batch
replayed after a failure replaces its own output instead of adding to it.
"""
