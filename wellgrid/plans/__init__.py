"""Named queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to a new subdirectory of the shared checkpoint directory. Each query module has a matching
``*_sql`` module with DuckDB reference queries, which the tests use to verify the results.
"""
