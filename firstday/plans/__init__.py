"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that also write tables accept `output_dir`, which defaults to a new directory under the
session's shared directory. The `*_sql` modules provide equivalent DuckDB reference queries for the tests.
"""
