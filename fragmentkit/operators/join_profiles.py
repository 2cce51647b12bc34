"""Join size and skew profiles, computed from key counts without running the join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.text import quoted
from fragmentkit.operators.buckets import equal_width_bucket


def join_key_counts(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return the `left_rows` and `right_rows` counts for each non-null join `key` in either table."""
    return _count_rows_per_side(_union_keys_with_side(left, right, left_key, right_key))


def join_bucket_profile(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    num_buckets: int = 5,
) -> DataFrame:
    """Return an inner join's input and output row counts and heaviest key per equal-width bucket of both sides' keys."""
    counts = _count_rows_per_side(
        equal_width_bucket(
            _union_keys_with_side(left, right, left_key, right_key), "key", num_buckets
        ),
        "bucket",
    )
    pair_counts = counts.withColumn("pairs", F.expr("left_rows * right_rows"))
    bucket_stats = pair_counts.groupBy("bucket").agg(
        F.sum("left_rows").alias("left_rows"),
        F.sum("right_rows").alias("right_rows"),
        F.sum("pairs").alias("joined_rows"),
        F.expr(
            "min_by(key, struct(-pairs, key)) FILTER (WHERE pairs > 0) AS heaviest_key"
        ),
        F.max("pairs").alias("heaviest_rows"),
    )
    all_buckets = left.sparkSession.range(num_buckets, numPartitions=1).selectExpr(
        "int(id) AS bucket"
    )
    count_columns = ["left_rows", "right_rows", "joined_rows", "heaviest_rows"]
    return all_buckets.join(bucket_stats, "bucket", "left").fillna(0, count_columns)


def _union_keys_with_side(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    left_keys = left.selectExpr(f"{quoted(left_key)} AS key", "true AS is_left")
    return left_keys.union(right.selectExpr(quoted(right_key), "false")).filter(
        "key IS NOT NULL"
    )


def _count_rows_per_side(keys: DataFrame, *extra_group_columns: str) -> DataFrame:
    counts = F.expr("count_if(is_left) AS left_rows"), F.expr(
        "count_if(NOT is_left) AS right_rows"
    )
    return keys.groupBy("key", *extra_group_columns).agg(*counts)
