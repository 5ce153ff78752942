"""Structured Streaming jobs that read Parquet files from landing directories.

Rows can arrive weeks late and must not be dropped, so no job uses a watermark. State that grows over
time is therefore stored in partitioned tables, and each micro-batch reads only the affected partitions.
Batches are idempotent, so a restart neither loses nor duplicates data.
"""
