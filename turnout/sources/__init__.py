"""Readers and writers: Parquet tables, CSV chunks, raw uploads, the history and the hash store."""
