"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
scratch directory and never modify ``data_dir``. Where a query can be expressed in plain SQL, the
matching ``*_sql`` module holds a DuckDB reference query, and the tests compare the two results.
"""
