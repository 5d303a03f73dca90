"""Readers and writers: the parquet tables, thread exports, mbox archives and versioned snapshots."""
