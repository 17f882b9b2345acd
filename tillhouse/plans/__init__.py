"""Batch jobs that read sources, apply operators and write tables. All jobs are idempotent."""
