"""Batch jobs.  Each public job is a function of ``(spark, tables_dir)`` returning a DataFrame,
built from transforms that take and return DataFrames so that streams can reuse them."""
