"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data accept an
optional output path, which defaults to a new scratch directory. The ``*_sql`` modules define
equivalent DuckDB queries, and the tests check that both produce the same results.
"""
