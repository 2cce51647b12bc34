"""Read and write Parquet datasets bucketed by a key, so that joins on that key avoid a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.functions.text import quoted
from fragmentkit.sources.locations import Location

# Matches Spark's default limit.
MAX_BUCKETS = 100_000


def bucket_id(key: str, num_buckets: int) -> Column:
    """Return the bucket id that Spark assigns to a row."""
    return F.pmod(F.hash(quoted(key)), F.lit(num_buckets))


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write bucketed Parquet to a new directory.

    Input already hash-partitioned by `key` into `num_buckets` partitions produces one file per bucket.
    """
    if Location(df.sparkSession, path).count("*"):
        raise FileExistsError(f"{path} is not empty")
    with _temporary_table(df.sparkSession) as table_name:
        df.write.format("parquet").bucketBy(num_buckets, key).option(
            "path", path
        ).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    with _temporary_table(spark) as table_name:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        bucket_clause = f"CLUSTERED BY ({quoted(key)}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing metadata only in its catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
