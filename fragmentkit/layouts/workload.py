"""Query statistics and fragment edge tuning for range query logs (`query_id`, `min_rating`, `max_rating`)."""

import math
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.functions.literals import create_literal_df
from fragmentkit.functions.numbers import interval_index
from fragmentkit.functions.text import quoted
from fragmentkit.layouts.scheme import FIVE_STAR_SCHEME, FRAGMENT, RangeScheme
from fragmentkit.operators.ordering import with_prefix_sums
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import materialize

TENTH_STAR_SCHEME = RangeScheme.equal_width(50)


def compute_query_stats(
    df: DataFrame, queries_df: DataFrame, scheme: RangeScheme = FIVE_STAR_SCHEME
) -> DataFrame:
    """Compute `matching_rows`, `fragments_hit` and `mean_rating` for each query.

    To avoid a range join, the distinct values and query bounds are sorted together, and each result is the
    difference between the prefix sums at the query's two bounds. The sums are fixed-point integers, so the
    subtraction loses no precision.
    """
    scale = 2.0 ** (62 - math.frexp(max(map(abs, scheme.edges)))[1])
    value = F.col(quoted(scheme.column)).cast("double").alias("value")
    histogram_df = materialize(
        scheme.route(df).groupBy(FRAGMENT, value).agg(F.count("*").alias("size"))
    )
    scaled_sum = (F.col("value") * scale).cast("bigint").cast("decimal(19,0)") * F.col(
        "size"
    )
    values_df = histogram_df.select(
        "value", F.lit(0).alias("side"), "size", scaled_sum.alias("units")
    )
    # A lower bound (side -1) sorts just before its value and an upper bound (side 1) just after.
    bounds_df = queries_df.filter(_is_valid_query()).selectExpr(
        "query_id",
        "stack(2, min_rating, -1, max_rating, 1) AS (value, side)",
        "0 AS size",
        "0 AS units",
    )
    union_df = values_df.unionByName(bounds_df, allowMissingColumns=True)
    prefix_sums = with_prefix_sums(
        union_df, ["value", "side", "query_id"], {"rank": "size", "total": "units"}
    )
    bound_sums_df = prefix_sums.rows.filter("side != 0")
    rank_ranges_df = bound_sums_df.groupBy("query_id").agg(
        F.expr("min(rank) + 1 AS first_rank"),
        F.expr("max(rank) AS last_rank"),
        F.expr("sum(side * total) AS total"),
    )

    fragment_ends = list(
        accumulate(
            size
            for _, size in sorted(histogram_df.groupBy(FRAGMENT).sum("size").collect())
        )
    )
    first_fragment, last_fragment = (
        interval_index(rank, fragment_ends, closed_above=True)
        for rank in ("first_rank", "last_rank")
    )
    match_count = F.expr("last_rank - first_rank + 1")
    stats_df = rank_ranges_df.filter(match_count > 0).select(
        "query_id",
        match_count.alias("matching_rows"),
        (last_fragment - first_fragment + 1).alias("fragments_hit"),
        (F.col("total").cast("double") / match_count / scale).alias("mean_rating"),
    )
    result_df = queries_df.select("query_id").join(stats_df, "query_id", "left")
    return result_df.fillna({"matching_rows": 0, "fragments_hit": 0})


def tune_edges(
    df: DataFrame,
    queries_df: DataFrame,
    fragment_count: int = 5,
    candidates: RangeScheme = TENTH_STAR_SCHEME,
) -> DataFrame:
    """Return the fragments, split at edges of `candidates`, that minimize the total rows scanned by the queries.

    A query scans every fragment it overlaps. Spark aggregates both tables to counts per candidate interval, then
    dynamic programming on the driver finds the optimal split points. Ties are broken in favor of smaller edges.
    """
    require_positive_int(fragment_count, "the fragment count")
    if fragment_count > candidates.count:
        raise ValueError(
            f"{candidates.count} candidate intervals cannot form {fragment_count} fragments"
        )
    overlapping_df = queries_df.filter(
        _is_valid_query()
        & (F.col("min_rating") <= candidates.edges[-1])
        & (F.col("max_rating") >= candidates.edges[0])
    )
    rows_below, query_starts_below, query_ends_below = run_concurrently(
        df.sparkSession,
        lambda: _cumulative_counts(
            df.filter(candidates.covers()), candidates.column, candidates
        ),
        lambda: _cumulative_counts(overlapping_df, "min_rating", candidates),
        lambda: _cumulative_counts(overlapping_df, "max_rating", candidates),
    )

    def count_rows_and_queries(low: int, high: int) -> tuple[int, int]:
        return (
            rows_below[high] - rows_below[low],
            query_starts_below[high] - query_ends_below[low],
        )

    best_by_edge = {0: (0, (0,))}
    for _ in range(fragment_count):
        best_by_edge = {
            high: min(
                (
                    cost + math.prod(count_rows_and_queries(low, high)),
                    (*split_points, high),
                )
                for low, (cost, split_points) in best_by_edge.items()
                if low < high
            )
            for high in range(min(best_by_edge) + 1, candidates.count + 1)
        }
    fragment_rows = [
        (
            fragment,
            candidates.edges[low],
            candidates.edges[high],
            *count_rows_and_queries(low, high),
        )
        for fragment, (low, high) in enumerate(
            pairwise(best_by_edge[candidates.count][1])
        )
    ]
    schema = "fragment int, lower_edge double, upper_edge double, row_count bigint, query_count bigint"
    return create_literal_df(df.sparkSession, fragment_rows, schema)


def _is_valid_query() -> Column:
    """Return a predicate matching queries whose bounds are in order and are neither null nor NaN."""
    return F.expr("min_rating <= max_rating AND NOT isnan(max_rating)")


def _cumulative_counts(df: DataFrame, column: str, scheme: RangeScheme) -> list[int]:
    """For each edge of the scheme, count the rows whose `column` falls in a fragment below that edge."""
    counts = dict(df.groupBy(scheme.nearest_fragment(column)).count().collect())
    return list(
        accumulate(
            (counts.get(fragment, 0) for fragment in range(scheme.count)), initial=0
        )
    )
