"""Equi-joins that keep tasks balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragmentkit.functions.literals import create_literal_df
from fragmentkit.functions.salts import row_salt
from fragmentkit.functions.text import quoted
from fragmentkit.plans.scratch import materialize
from fragmentkit.plans.sizing import (
    estimated_bytes,
    fits_broadcast,
    underutilizes_cores,
    shuffle_partitions,
    repartition_if_small,
)

# Sample one in this many rows to detect hot keys.
SAMPLE_STEP = 100
# Target input or output rows per tile (one cell of a hot key's salt grid), up to one tile per shuffle partition.
ROWS_PER_TILE = 50_000
# Only this many of the hottest keys are salted, which bounds the broadcast salt plan. The rest join as usual.
MAX_TILED_KEYS = 10_000
# Rows with more matches than this on the broadcast side are worth shuffling before the join fans them out.
MAX_LOCAL_FAN_OUT = 100


def equi_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Inner join, returning all `left` columns, then all `right` columns. Duplicate keys fan out; nulls never match.

    Right-side columns with conflicting names get the suffix `_right`.
    """
    renames = resolve_name_collisions(left.columns, right.columns)
    right = right.withColumnsRenamed(renames)
    right_key = renames.get(right_key, right_key)
    return balanced_join(
        *rebalance_join_fan_out(left, right, left_key, right_key),
        [left_key],
        right_on=[right_key],
    )


def rebalance_join_fan_out(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> tuple[DataFrame, DataFrame]:
    """Return both inputs, partitioned so that no single task produces most of a broadcast join's output.

    A broadcast join fans rows out in the task that scans them. High fan-out rows on the larger side are therefore
    repartitioned round-robin, which also spreads duplicates, at the cost of a second scan. Other rows are not shuffled.
    """
    if estimated_bytes(left) < estimated_bytes(right):
        return rebalance_join_fan_out(right, left, right_key, left_key)[::-1]
    if not fits_broadcast(right):
        return left, right
    if underutilizes_cores(left):
        return repartition_if_small(left), right
    match_counts = (
        _without_null_keys(right, [right_key])
        .groupBy(F.col(quoted(right_key)).alias("_crowded"))
        .count()
    )
    hot_keys = F.broadcast(
        match_counts.filter(F.col("count") > MAX_LOCAL_FAN_OUT).select("_crowded")
    )
    if hot_keys.isEmpty():
        return left, right
    is_hot_key = F.col(quoted(left_key)) == F.col("_crowded")
    repartitioned = left.join(hot_keys, is_hot_key, "semi").repartition(
        shuffle_partitions(left.sparkSession)
    )
    return left.join(hot_keys, is_hot_key, "anti").union(repartitioned), right


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    right_on: Sequence[str] | None = None,
    costly_left: bool = False,
) -> DataFrame:
    """Run an inner or left join equivalent to `left.join(right, on, how)`, salting hot keys to spread them over tasks.

    Broadcast joins need no salting; see `rebalance_join_fan_out`. Otherwise, sampling detects keys with many input
    or output rows, and each is split into a grid of tiles. A left row is salted to one grid row and replicated
    across its tiles, and a right row likewise to one grid column, so every pair is joined exactly once. Spark's
    adaptive skew join considers only input bytes, and would miss a key that is moderately frequent on both sides.

    Sampling evaluates each input an extra time. Set `costly_left` to materialize the left side instead.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    left_keys = list(on)
    right_keys = list(right_on or on)
    if fits_broadcast(right) or (how == "inner" and fits_broadcast(left)):
        return _join(left, right, left_keys, right_keys, how)

    right = _without_null_keys(right, right_keys)
    if how == "inner":
        left = _without_null_keys(left, left_keys)
    if costly_left:
        left = materialize(left)
    left_hash, right_hash = _key_hashes(left, right, left_keys, right_keys)
    grids = _plan_salt_grids(left.select(left_hash), right.select(right_hash), how)
    if not grids:
        return _join(left, right, left_keys, right_keys, how)

    salt_plan = F.broadcast(
        create_literal_df(
            left.sparkSession,
            grids,
            "_key_hash bigint, _row_count int, _column_count int",
        )
    )
    right_tile = "_tile" if left_keys == right_keys else "_right_tile"
    left = _repartition_by_tile(
        left, left_hash, salt_plan, "_tile", picks="_row", visits="_column"
    )
    right = _repartition_by_tile(
        right, right_hash, salt_plan, right_tile, picks="_column", visits="_row"
    )
    joined = _join(left, right, [*left_keys, "_tile"], [*right_keys, right_tile], how)
    return joined.drop("_tile", right_tile)


def _join(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    how: str,
) -> DataFrame:
    if left_keys == right_keys:
        return left.join(right, left_keys, how)
    conditions = [
        F.col(quoted(a)) == F.col(quoted(b))
        for a, b in zip(left_keys, right_keys, strict=True)
    ]
    return left.join(right, conditions, how)


def _without_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def _key_hashes(
    left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str]
) -> list[Column]:
    """Hash each side's join keys after casting them to a common type, so that equal keys have equal hashes."""
    common_schema = (
        left.select(*map(quoted, left_keys))
        .union(right.select(*map(quoted, right_keys)))
        .schema
    )
    return [
        F.xxhash64(
            *(
                F.col(quoted(key)).cast(field.dataType)
                for key, field in zip(keys, common_schema, strict=True)
            )
        )
        for keys in (left_keys, right_keys)
    ]


def _plan_salt_grids(
    left_hashes: DataFrame, right_hashes: DataFrame, how: str
) -> list[tuple[int, int, int]]:
    """Return a (key hash, grid row count, grid column count) tuple for each hot key."""
    left, right = (
        hashes.sample(1 / SAMPLE_STEP, seed=0).toDF("key_hash")
        for hashes in (left_hashes, right_hashes)
    )
    samples = left.withColumn("is_left", F.lit(True)).union(
        right.withColumn("is_left", F.lit(False))
    )
    # Ignore each key's first sampled occurrence, since it says nothing about the key's frequency.
    estimated_counts = samples.groupBy("key_hash").agg(
        F.expr(f"greatest(1D, (count_if(is_left) - 1) * {SAMPLE_STEP}) AS left_rows"),
        F.expr(
            f"greatest(1D, (count_if(NOT is_left) - 1) * {SAMPLE_STEP}) AS right_rows"
        ),
    )
    output_rows = F.expr("left_rows * right_rows")
    hot_keys = (
        estimated_counts.filter(output_rows > ROWS_PER_TILE)
        .orderBy(output_rows.desc())
        .limit(MAX_TILED_KEYS)
        .collect()
    )

    max_tiles = shuffle_partitions(left_hashes.sparkSession)
    grids = []
    for key_hash, left_rows, right_rows in hot_keys:
        num_tiles = min(math.ceil(left_rows * right_rows / ROWS_PER_TILE), max_tiles)
        # Square tiles minimize replication. Left joins must not replicate left rows, as each copy could be unmatched.
        num_columns = (
            min(max(int(math.sqrt(num_tiles * right_rows / left_rows)), 1), num_tiles)
            if how == "inner"
            else 1
        )
        grids.append((key_hash, num_tiles // num_columns, num_columns))
    return grids


def _repartition_by_tile(
    df: DataFrame,
    key_hash: Column,
    salt_plan: DataFrame,
    name: str,
    picks: str,
    visits: str,
) -> DataFrame:
    """Repartition by tile, salting each row along the `picks` grid axis and replicating it along the `visits` axis.

    A key's tiles map to consecutive partitions, offset by its hash, so no two of them share a task.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    tile_sql = f"int((pmod(_key_hash, {num_partitions}) + _row * _column_count + _column) % {num_partitions}) AS {name}"
    return (
        df.withColumns({"_salt": row_salt(df), "_key_hash": key_hash})
        .join(salt_plan, "_key_hash", "left")
        .fillna({"_row_count": 1, "_column_count": 1})
        .withColumn(picks, F.expr(f"pmod(_salt, {picks}_count)"))
        .withColumn(visits, F.expr(f"explode(sequence(0, {visits}_count - 1))"))
        .selectExpr(*map(quoted, df.columns), tile_sql)
        .repartitionById(num_partitions, name)
    )


def resolve_name_collisions(
    left_columns: Sequence[str], right_columns: Sequence[str]
) -> dict[str, str]:
    """Map `right_columns` that collide with `left_columns` to unique names. Matching is case-insensitive, as in Spark."""
    left_names = {name.lower() for name in left_columns}
    used_names = left_names | {name.lower() for name in right_columns}
    renames = {}
    for name in right_columns:
        if name.lower() in left_names:
            candidate = name
            while candidate.lower() in used_names:
                candidate += "_right"
            used_names.add(candidate.lower())
            renames[name] = candidate
    return renames
