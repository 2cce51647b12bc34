"""Staging tables for jobs that would otherwise need scratch space several times the size of the corpus."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fragmentkit.plans.scratch import materialize, materialize_result
from fragmentkit.session import overridden

# Use small row groups and check their size after every row, so multi-megabyte rows do not exhaust a reader's heap.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory, clean up its upstream shuffle files, and read it back."""
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df, PARQUET_OPTIONS)


def stage_result(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build_df` and delete the intermediate tables it staged."""
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        return materialize_result(spark, build_df, PARQUET_OPTIONS)
