"""Readers and writers for input tables, month-partitioned tables, upsert tables and report files."""
