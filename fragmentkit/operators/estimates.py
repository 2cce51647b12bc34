"""Sketches and samples for planning sorts, joins and layouts. Each task emits a fixed-size summary."""

import math
from collections.abc import Mapping
from statistics import median

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from fragmentkit.errors import require_positive_int
from fragmentkit.functions.literals import (
    create_literal_df,
    array_literal,
    map_lookup,
    number_sql,
)
from fragmentkit.functions.text import quoted
from fragmentkit.operators.join_profiles import join_key_counts
from fragmentkit.operators.selection import is_within_group_limit, keys_at_ranks
from fragmentkit.plans.scratch import materialize

ALL_GROUPS = -1

# Sketch sizes, for a standard error of 0.8% in distinct counts and a rank error of about 0.02% in quantiles.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 16_384
SKETCH_MERGE_GROUPS = 1024

# Depth and width of the join size sketch, and the fraction of rows above which a key gets a dedicated counter.
JOIN_SKETCH_DEPTH = 3
JOIN_SKETCH_WIDTH = 1 << 16
JOIN_SKETCH_HEAVY_SHARE = 0.001


def estimate_sort_boundaries(
    df: DataFrame, key: str, num_ranges: int = 100
) -> DataFrame:
    """Estimate the quantiles that split a numeric or timestamp column into `num_ranges` equal parts, in one scan.

    Every `boundary` is a value from the column. The result is empty if the column has no values.
    """
    require_positive_int(num_ranges, "the number of ranges")
    key_type = df.schema[key].dataType
    column = F.col(quoted(key))
    is_timestamp = isinstance(key_type, TimestampType)
    sketch_type = (
        "bigint" if is_timestamp or isinstance(key_type, IntegralType) else "double"
    )
    values = df.select(
        (F.unix_micros(column) if is_timestamp else column.cast(sketch_type)).alias(
            "value"
        )
    )
    partials = _group_for_partial_merge(values).agg(
        F.expr(f"kll_sketch_agg_{sketch_type}(value, {QUANTILE_SKETCH_SIZE}) AS sketch")
    )
    sketch = partials.selectExpr(
        f"kll_merge_agg_{sketch_type}(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"
    )
    probabilities = array_literal(i / num_ranges for i in range(1, num_ranges)).cast(
        "array<double>"
    )
    quantiles = F.call_function(
        f"kll_sketch_get_quantile_{sketch_type}", "sketch", probabilities
    )
    boundaries = sketch.filter(f"kll_sketch_get_n_{sketch_type}(sketch) > 0").select(
        F.posexplode(quantiles)
    )
    boundary = (
        F.timestamp_micros("col") if is_timestamp else F.col("col").cast(key_type)
    )
    return boundaries.select(
        (F.col("pos") + 1).alias("boundary_no"), boundary.alias("boundary")
    )


def estimate_distinct_counts(
    df: DataFrame, group_column: str, num_groups: int, estimates: Mapping[str, str]
) -> DataFrame:
    """Return the exact `row_count` and approximate distinct counts for groups 0 to `num_groups` - 1 and `ALL_GROUPS`.

    `estimates` maps each output column to its source column. `ALL_GROUPS` is merged from the per-group sketches.
    """
    sketches = df.groupBy(group_column).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(source, DISTINCT_SKETCH_BITS).alias(name)
            for name, source in estimates.items()
        ),
    )
    with_rollup = sketches.withColumn(
        group_column, F.explode(F.array(group_column, F.lit(ALL_GROUPS)))
    )
    merged = with_rollup.groupBy(group_column).agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in estimates
        ),
    )
    groups = df.sparkSession.range(ALL_GROUPS, num_groups, numPartitions=1).selectExpr(
        f"int(id) AS {group_column}"
    )
    return groups.join(merged, group_column, "left").fillna(0)


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.002) -> DataFrame:
    """Return numeric keys found in at least `min_share` of non-null rows, with `estimated_rows` and `total_rows`.

    A frequent-items sketch selects a few candidates and a second scan counts only those, so the shuffle stays
    small regardless of key cardinality.
    """
    keys = df.select(F.col(quoted(key)).alias("key")).filter("key IS NOT NULL")
    counts_df = keys.groupBy(_key_if_frequent(keys, min_share / 2).alias(key)).agg(
        F.count("*").alias("estimated_rows")
    )
    counts = counts_df.collect()
    total = sum(count for _, count in counts)
    min_rows = math.ceil(round(min_share * total, 6))
    heavy_hitters = [
        (value, count)
        for value, count in counts
        if value is not None and count >= min_rows
    ]
    return create_literal_df(
        df.sparkSession, heavy_hitters, counts_df.schema
    ).withColumn("total_rows", F.lit(total).cast("bigint"))


def estimate_join_size(
    left: DataFrame, right: DataFrame, key: str, tolerance: float = 0.1
) -> DataFrame:
    """Return one row with a numeric-key join's `estimated_pairs` and exact non-null `left_rows` and `right_rows`.

    Both sides are reduced to count sketches, whose inner product estimates the join size (Cormode and
    Garofalakis, 2005). Heavy hitters, which would dominate the error, get dedicated counters. The sketches also
    bound their own error; if ten relative standard errors exceed `tolerance`, exact key counts are used instead.
    """
    combined = left.selectExpr(f"{quoted(key)} AS key", "1 AS in_left").union(
        right.selectExpr(quoted(key), "0")
    )
    keys = combined.filter("key IS NOT NULL")
    hashed = (
        keys.withColumn("own", _key_if_frequent(keys, JOIN_SKETCH_HEAVY_SHARE))
        .selectExpr("*", f"explode(sequence(1, {JOIN_SKETCH_DEPTH})) AS depth")
        .selectExpr("*", "if(own IS NULL, xxhash64(depth, key), 0) AS hash")
        .selectExpr(
            "*",
            f"pmod(hash, {JOIN_SKETCH_WIDTH}) AS counter",
            "if(hash < 0, -1, 1) AS sign",
        )
    )
    counters = hashed.groupBy("depth", "own", "counter").agg(
        F.expr("sum(in_left) AS left_rows"),
        F.expr("sum(1 - in_left) AS right_rows"),
        F.expr("double(sum(sign * in_left)) AS l"),
        F.expr("double(sum(sign * (1 - in_left))) AS r"),
    )
    sketches = counters.groupBy("depth").agg(
        F.sum("left_rows"),
        F.sum("right_rows"),
        F.expr("sum(l * r)"),
        F.expr(
            f"sqrt(sum(if(own IS NULL, l * l, 0)) * sum(if(own IS NULL, r * r, 0)) / {JOIN_SKETCH_WIDTH})"
        ),
    )
    estimates = sketches.drop("depth").collect() or [(0, 0, 0, 0)]
    left_rows, right_rows, join_size, standard_error = map(
        median, zip(*estimates, strict=True)
    )
    if 10 * standard_error > tolerance * join_size:
        (join_size,) = (
            join_key_counts(left, right, key, key)
            .selectExpr("sum(left_rows * right_rows)")
            .first()
        )
    schema = "left_rows bigint, right_rows bigint, estimated_pairs bigint"
    return create_literal_df(
        left.sparkSession, [(left_rows, right_rows, int(join_size))], schema
    )


def stratified_sample(
    df: DataFrame, group_column: str, id_column: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly 1/`one_in` (rounded up) of each of a few integer-keyed groups and add a sampling `weight`.

    The rows with the smallest hashes of their unique numeric id are selected, so the sample is deterministic
    for a given table and seed, regardless of physical layout.
    """
    require_positive_int(one_in, "one_in")
    group_sizes = dict(df.groupBy(group_column).count().collect())
    sample_sizes = {g: -(-size // one_in) for g, size in group_sizes.items()}
    hashed = df.withColumn("_lot", F.xxhash64(id_column, F.lit(seed)) / 2.0**64 + 0.5)
    sort_keys = ["_lot", id_column]
    # Hashes are uniform on [0, 1], so prefilter to the lowest ones with a margin of ten standard deviations.
    cutoffs = {
        g: (sample_sizes[g] + 10 * math.sqrt(sample_sizes[g]) + 50) / size
        for g, size in group_sizes.items()
    }
    candidates = materialize(
        hashed.filter(F.col("_lot") <= map_lookup(cutoffs, F.col(group_column)))
    )
    candidate_counts = dict(candidates.groupBy(group_column).count().collect())
    if any(
        candidate_counts.get(g, 0) < sample_size
        for g, sample_size in sample_sizes.items()
    ):
        candidates, candidate_counts = hashed, group_sizes
    boundary_keys = keys_at_ranks(
        candidates, group_column, sort_keys, sample_sizes, candidate_counts
    )
    sampled = candidates.filter(
        is_within_group_limit(group_column, sort_keys, boundary_keys)
    ).drop("_lot")
    weight = map_lookup(
        {g: group_sizes[g] / sample_sizes[g] for g in group_sizes}, F.col(group_column)
    )
    return sampled.withColumn("weight", weight.cast("double"))


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group rows for a two-stage merge, so that no single task receives a sketch from every scan task."""
    return df.withColumn("lane", F.spark_partition_id() % SKETCH_MERGE_GROUPS).groupBy(
        "lane"
    )


def _key_if_frequent(keys: DataFrame, min_share: float) -> Column:
    """Return `key` for up to 2/`min_share` values, including all above `min_share` of the rows, and null otherwise."""
    # Adding 0 normalizes -0.0 to 0.0. Joins treat them as equal, but set lookups do not.
    merge_groups = _group_for_partial_merge(keys.selectExpr("key + 0 AS key"))
    # Tracking this many items keeps the frequency error below half of `min_share`.
    max_tracked = math.ceil(8 / min_share)
    top_k = math.ceil(2 / min_share)
    partials = merge_groups.agg(
        F.expr(f"approx_top_k_accumulate(key, {max_tracked}) AS sketch")
    )
    merged = partials.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch")
    )
    candidates = [
        row.item
        for row in merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))"
        ).collect()
    ]
    return F.expr(
        f"if(key + 0 IN ({', '.join(map(number_sql, candidates)) or 'NULL'}), key, NULL)"
    )
