"""Structured Streaming jobs over transactions arriving as Parquet files."""
