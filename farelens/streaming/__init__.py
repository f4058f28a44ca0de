"""Structured Streaming versions of the incremental reports.

Each job reads a folder of arriving Parquet files as a stream, keeps its running
result in Spark's state store (checkpointed below the shared folder) and emits,
per micro-batch, the keys whose values changed (``update`` mode).  A
``foreachBatch`` sink appends those rows to an upsert log partitioned by batch
id; the current table is the latest row per key.  A batch replayed after a
failure recomputes the same rows from the same checkpointed state, so restarts
neither lose nor double-count rows, and no stored file is ever rewritten.
"""
