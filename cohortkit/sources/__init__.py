"""Readers and writers: Parquet tables, CSV/ORC folder trees, exports, stage outputs."""
