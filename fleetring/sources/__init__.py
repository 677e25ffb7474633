"""Readers and writers: the fleet's Parquet tables, the upload feed and snapshots."""
