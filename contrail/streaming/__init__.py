"""Structured Streaming jobs: continuous ingest, scoring and monitoring.

Every job keeps a checkpoint and writes each micro-batch idempotently (file
sink, or partition overwrite keyed by the batch id), so a stop and restart
neither loses nor repeats input.
"""
