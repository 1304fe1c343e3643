"""Batch jobs. Each reads input paths, writes under one output directory and returns its main table as stored."""
