"""Named queries over a directory of Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that run a job write its files
and tables to the shared scratch directory. Each module has a companion ``<module>_sql`` with
equivalent DuckDB queries for the results that can be expressed in SQL.
"""
