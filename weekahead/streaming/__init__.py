"""Structured Streaming jobs that incrementally update stored tables.

No watermarks are used, because corrections can arrive years late and must still be applied. Most jobs therefore
keep their state in Parquet tables and read back only the rows affected by a micro-batch.
Every table tracks its committed micro-batches, so replaying one after a restart is idempotent.
"""
