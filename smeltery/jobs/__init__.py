"""Predefined jobs over the company's raw tables, with one module per domain.

A job that takes `(spark, data_dir)` reads its inputs from `<data_dir>/<table>.parquet`, writes any
tables into a new schema under `spark.checkpoint.dir`, and returns its result. The `*_sql` modules
contain the equivalent DuckDB reference queries that the jobs are tested against.
"""
