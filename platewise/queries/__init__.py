"""Predefined queries over a *data folder*, which stores each table as ``<name>.parquet``.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job write its
output to scratch space. Where a query can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant holds the
DuckDB equivalent, and the tests check that the two results match.
"""
