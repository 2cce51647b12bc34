"""Range bucketing based on a table's observed key distribution."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fragmentkit.errors import require_positive_int
from fragmentkit.functions.literals import create_literal_df, array_literal
from fragmentkit.functions.numbers import equal_width_edges, interval_index, nan_to_null
from fragmentkit.functions.text import quoted
from fragmentkit.operators.ordering import with_prefix_sums
from fragmentkit.plans.scratch import materialize


class Bucket(NamedTuple):
    path: str
    min_key: int
    max_key: int
    row_count: int


def key_bounds(*keys: tuple[DataFrame, str]) -> DataFrame:
    """Return one row with `min_key` and `max_key` across the (DataFrame, column) pairs, ignoring null and NaN."""
    values = reduce(
        DataFrame.union,
        (df.select(_key_without_nan(df, key).alias("key")) for df, key in keys),
    )
    return values.agg(F.min("key").alias("min_key"), F.max("key").alias("max_key"))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return the `row_count` of each non-null `key`. Map-side aggregation keeps hot keys from skewing the shuffle."""
    keys = df.select(F.col(quoted(key)).alias("key")).filter("key IS NOT NULL")
    return keys.groupBy("key").agg(F.count("*").alias("row_count"))


def equal_width_bucket(df: DataFrame, key: str, num_buckets: int = 5) -> DataFrame:
    """Add a `bucket` column that splits the observed key range into equal widths, dropping null and NaN keys.

    Lower bounds are inclusive. The last bucket also includes the maximum, so a constant key is assigned to it.
    """
    require_positive_int(num_buckets, "the bucket count")
    min_key, max_key = key_bounds((df, key)).first()
    edges = (
        equal_width_edges(0, 0, num_buckets)
        if min_key is None
        else equal_width_edges(min_key, max_key, num_buckets)
    )
    valid_df = df.filter(_key_without_nan(df, key).isNotNull())
    return valid_df.withColumn("bucket", interval_index(key, edges, closed_above=False))


def equal_depth_ranges(df: DataFrame, key: str, num_ranges: int = 5) -> DataFrame:
    """Return up to `num_ranges` key ranges of similar row count. Keys are never split, so some ranges may be absent."""
    require_positive_int(num_ranges, "the fragment count")
    cumulative_counts, totals = with_prefix_sums(
        key_counts(df, key), ["key"], {"before": "row_count"}
    )
    return cumulative_counts.groupBy(
        F.expr(f"int(before * {num_ranges} div {totals['row_count']}) AS fragment")
    ).agg(
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
        F.count("*").alias("key_count"),
        F.sum("row_count").alias("row_count"),
    )


def route_by_ranges(df: DataFrame, key: str, ranges: DataFrame) -> DataFrame:
    """Assign each row a `fragment` from `equal_depth_ranges` without a shuffle, dropping null keys."""
    sorted_ranges = sorted(ranges.select("fragment", "max_key").collect())
    index = interval_index(
        key, [row.max_key for row in sorted_ranges[:-1]], closed_above=True
    )
    fragment = F.get(array_literal(row.fragment for row in sorted_ranges), index).cast(
        "int"
    )
    return df.filter(F.col(quoted(key)).isNotNull()).withColumn("fragment", fragment)


def split_overloaded_buckets(
    df: DataFrame, key: str, parts: int = 100, fan_out: int = 5
) -> DataFrame:
    """Split an integer key's range until each bucket has at most 1/`parts` of the rows, or a single key.

    An overloaded bucket is split into `fan_out` equal-width subranges; `path` records the child index at each split.
    Fewer than `parts` buckets can be overloaded at a time, so each pass collects only a small result to the driver.
    """
    require_positive_int(parts, "parts")
    if not 2 <= fan_out <= 10:
        raise ValueError(
            f"fan_out must be from 2 to 10, as a path has one digit per split, got {fan_out}"
        )
    counts = materialize(key_counts(df, key))
    root = Bucket("", *counts.agg(*_bucket_aggregates()).first())
    pending = [root] if root.row_count else []
    finished = []
    while pending:
        overloaded = []
        for bucket in pending:
            must_split = (
                bucket.row_count * parts > root.row_count
                and bucket.min_key < bucket.max_key
            )
            (overloaded if must_split else finished).append(bucket)
        pending = _split_buckets(counts, overloaded, fan_out) if overloaded else []
    return create_literal_df(
        df.sparkSession,
        finished,
        "path string, min_key bigint, max_key bigint, row_count bigint",
    )


def _split_buckets(
    counts: DataFrame, buckets: Sequence[Bucket], fan_out: int
) -> list[Bucket]:
    """Split `buckets`, which must be sorted by key, in one scan and return their non-empty children in key order."""
    lower_bounds = [bucket.min_key for bucket in buckets]
    edges = [
        edge
        for bucket in buckets
        for edge in equal_width_edges(bucket.min_key, bucket.max_key, fan_out)
    ]
    bucketed = counts.filter(
        F.col("key").between(lower_bounds[0], buckets[-1].max_key)
    ).withColumns(
        {
            "parent": interval_index("key", lower_bounds[1:], closed_above=False),
            "highs": array_literal(bucket.max_key for bucket in buckets),
            "edges": array_literal(edges),
        }
    )
    child_sql = " + ".join(
        f"int(key >= edges[parent * {fan_out - 1} + {i}])" for i in range(fan_out - 1)
    )
    children = (
        bucketed.filter("key <= highs[parent]")
        .groupBy("parent", F.expr(child_sql))
        .agg(*_bucket_aggregates())
        .collect()
    )
    return [
        Bucket(f"{buckets[parent].path}{digit}", *stats)
        for parent, digit, *stats in sorted(children)
    ]


def _bucket_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.sum("row_count")]


def _key_without_nan(df: DataFrame, key: str) -> Column:
    column = F.col(quoted(key))
    return (
        nan_to_null(column)
        if isinstance(df.schema[key].dataType, (DoubleType, FloatType))
        else column
    )
