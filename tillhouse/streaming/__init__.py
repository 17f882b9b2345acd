"""Structured Streaming jobs. Restarts and replayed micro-batches cause no data loss or duplicates."""
