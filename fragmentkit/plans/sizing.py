"""Size estimates and checks for choosing an execution plan based on input size."""

from pyspark.sql import DataFrame, SparkSession

# Spark creates roughly one scan task per this many bytes until every core has a task.
SMALLEST_SCAN_BYTES = 4 << 20
PACKED_TASK_BYTES = 64 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: based on file sizes for a scan, and the worst case after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of a scan's source files, ignoring column pruning."""
    return int(
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether `df` is too small for its scan to produce one task per core."""
    return (
        estimated_bytes(df) < default_parallelism(df.sparkSession) * SMALLEST_SCAN_BYTES
    )


def repartition_if_small(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. A large input is not shuffled."""
    return (
        df.repartition(default_parallelism(df.sparkSession), *columns)
        if underutilizes_cores(df)
        else df
    )


def repartition_larger_side(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply `repartition_if_small` to a broadcast join's larger side, as even small inputs can have high fan-out."""
    if estimated_bytes(left) >= estimated_bytes(right):
        return repartition_if_small(left) if fits_broadcast(right) else left, right
    return left, repartition_if_small(right) if fits_broadcast(left) else right


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files to reduce the number of output files without a shuffle."""
    num_partitions = max(
        default_parallelism(df.sparkSession), estimated_bytes(df) // PACKED_TASK_BYTES
    )
    return df.coalesce(min(num_partitions, 2**31 - 1))
