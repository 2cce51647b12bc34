"""Predefined queries that run the library against a directory of Parquet tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that persist data write to a new
warehouse in the shared scratch directory. A `<QUERY>_SQL` constant next to a query holds the equivalent
DuckDB SQL, and the tests compare their results.
"""
