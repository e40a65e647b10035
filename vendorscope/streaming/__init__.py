"""Structured Streaming jobs: continuous ingest, running totals and incremental merges.

Every job keeps its progress in a checkpoint folder below a caller-given
work root (normally under the session's ``spark.checkpoint.dir``), so a
stopped job resumes where it left off, and writes every micro-batch under its
number, so a replayed batch replaces itself.
"""
