"""Structured Streaming jobs that read Parquet file sources and write results exactly once."""
