"""Restartable Structured Streaming versions of ingestion and scoring.

Each stream reads a folder of arriving parquet files, processes every
micro-batch with ``foreachBatch`` and writes one output partition per batch
id. Spark logs a batch's input offsets in the checkpoint before running it
and replays the same input with the same id after a failure; a replay finds
the batch's committed partition and skips it, so every row lands exactly once
across stops and restarts, and nothing is deleted.
"""
