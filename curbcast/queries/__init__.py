"""Predefined queries over a data directory containing one ``<table>.parquet`` per input table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a new
scratch directory under ``spark.checkpoint.dir``, which is kept for the lifetime of the application.
Queries expressible in SQL have a DuckDB reference query alongside them, and the tests compare the two.
"""
