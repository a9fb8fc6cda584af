"""Structured Streaming jobs over the filing feed and over bulk files landing in a folder.

Every job keeps its progress in a checkpoint folder and writes to an exactly-once sink (the
Parquet file sink, or foreachBatch writes that are idempotent per batch id), so a restart
after a stop neither loses nor repeats input. The feed's re-sent deliveries are removed with
streaming deduplication on delivery_id, whose state lives in the checkpoint.
"""
