"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in an input directory."""
