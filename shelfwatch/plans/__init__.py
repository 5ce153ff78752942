"""Batch jobs that write to the lake: individual layers, the daily pipeline, backfills and imports."""
