"""Top-N and rank selection without fully sorting each group."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragmentkit.functions.literals import Number, map_lookup
from fragmentkit.plans.scratch import materialize

Key = tuple[Number, ...]

# Maximum group size to sort in a single task.
MAX_SORT_ROWS = 100_000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    count: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the top `count` rows per group, with a 1-based row number in the column named by `rank`, if given.

    Each task applies the per-group limit before the shuffle, so a large group costs no more than a small one.
    Spark applies this optimization for limits up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank_col = rank or "_rank"
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col(rank_col) <= count).drop("_rank")


def keys_at_ranks(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    ranks: Mapping[int, int],
    sizes: Mapping[int, int],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> dict[int, Key]:
    """Return the exact key at 1-based rank `ranks[g]` for each group `g` of `sizes[g]` rows.

    Intended for a small number of groups. `key_cols` must be numeric and uniquely identify each row.
    While a group is too large to sort, lower and upper bounds on the target key are estimated from a sample and
    used to narrow the search (Floyd and Rivest, 1975). Each iteration retains about 1% of the rows and shuffles
    no more than the sample.
    """
    df, ranks, sizes = df.select(group_col, *key_cols), dict(ranks), dict(sizes)
    while max(sizes.values(), default=0) > max_sort_rows:
        lower, upper = _estimate_key_bounds(
            df, group_col, key_cols, ranks, sizes, max_sort_rows
        )
        bucket = (
            F.when(is_within_group_limit(group_col, key_cols, lower), 0)
            .when(~is_within_group_limit(group_col, key_cols, upper), 2)
            .otherwise(1)
        )
        counts = {
            (row[0], row[1]): row[2]
            for row in df.groupBy(group_col, bucket).count().collect()
        }
        target_buckets = {}
        for g in ranks:
            target_buckets[g] = 0
            while ranks[g] > counts.get((g, target_buckets[g]), 0):
                ranks[g] -= counts.get((g, target_buckets[g]), 0)
                target_buckets[g] += 1
            sizes[g] = counts[g, target_buckets[g]]
        df = materialize(
            df.filter(bucket == map_lookup(target_buckets, F.col(group_col)))
        )
    return _select_keys_by_sorting(df, group_col, key_cols, ranks)[0]


def is_within_group_limit(
    group_col: str, key_cols: Sequence[str], limits: Mapping[int, Key]
) -> Column:
    """Return whether a row's key is lexicographically at most its group's limit; null if the group has no limit."""
    result = F.lit(True)
    for index in reversed(range(len(key_cols))):
        value = F.col(key_cols[index])
        limit = map_lookup({g: limits[g][index] for g in limits}, F.col(group_col))
        result = F.when(value == limit, result).otherwise(value < limit)
    return result


def _estimate_key_bounds(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    ranks: dict[int, int],
    sizes: dict[int, int],
    sample_size: int,
) -> list[dict[int, Key]]:
    fractions = {g: min(1.0, sample_size / size) for g, size in sizes.items()}
    sample = materialize(df.filter(F.rand() < map_lookup(fractions, F.col(group_col))))
    margin = math.ceil(1.5 * math.sqrt(sample_size))
    rank_bounds = [
        {g: int(rank * fractions[g]) + offset for g, rank in ranks.items()}
        for offset in (-margin, margin)
    ]
    return _select_keys_by_sorting(sample, group_col, key_cols, *rank_bounds)


def _select_keys_by_sorting(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    *rank_maps: Mapping[int, int],
) -> list[dict[int, Key]]:
    """For each group-to-rank mapping, return the key at that rank in each group."""
    ranked = df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(group_col).orderBy(*key_cols))
    )
    matches = ranked.filter(
        F.col("_rank").isin(
            [map_lookup(ranks, F.col(group_col)) for ranks in rank_maps]
        )
    ).collect()
    return [
        {
            row[group_col]: tuple(row[name] for name in key_cols)
            for row in matches
            if row["_rank"] == ranks[row[group_col]]
        }
        for ranks in rank_maps
    ]
