"""Exact top-N similar movies by Jaccard similarity of their fans (the users who liked them).

A self-join on user is quadratic in each user's likes, so only light users go through that join. Its results give
each movie a threshold: a lower bound on its Nth-highest similarity. Heavy users, however many, are encoded as
bitmasks in fixed-size groups called panels. They generate candidate pairs only where the threshold is still
reachable, and shared fans are then counted exactly for the remaining pairs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.operators.joins import balanced_join
from fragmentkit.operators.ordering import number_rows
from fragmentkit.operators.selection import top_n_per_group
from fragmentkit.plans.scratch import materialize
from fragmentkit.plans.sizing import repartition_if_small

HEAVY_USER_LIKES = 500
# Users per panel. The bitmask of the first panel (the heaviest users) is stored on each movie row.
MASK_BITS = 63

PAIR = ["movieid", "other_movieid"]


class Candidates(NamedTuple):
    """Candidate top-N `pairs`, and the bitmask `panels` needed to resolve their `uncounted` fans."""

    pairs: DataFrame
    panels: DataFrame | None


def similar_movies(
    ratings: DataFrame,
    count: int = 10,
    min_shared_fans: int = 3,
    fan_rating_range: tuple[float, float] = (4.0, 5.0),
    heavy_user_likes: int = HEAVY_USER_LIKES,
) -> DataFrame:
    """Return the `count` most similar movies for each movie, ranked by the Jaccard `similarity` of their fans."""
    likes = (
        ratings.filter(F.col("rating").between(*fan_rating_range))
        .select("userid", "movieid")
        .dropna()
        .distinct()
    )
    pairs, panels = find_candidates(
        materialize(likes), count, min_shared_fans, heavy_user_likes
    )
    if panels is not None:
        pairs = _add_remaining_shared_fans(materialize(pairs), panels)
    top_pairs = _top_similar_pairs(pairs, count, min_shared_fans)
    return top_pairs.select(
        "movieid", "similar_rank", "other_movieid", "shared_fans", "similarity"
    )


def find_candidates(
    likes: DataFrame, count: int, min_shared_fans: int, heavy_user_likes: int
) -> Candidates:
    """Generate candidate movie pairs in both directions.

    `all_fans` is the sum of both movies' fan counts, `shared_fans` is the overlap counted so far, and `uncounted`
    is an upper bound on the remaining overlap.
    """
    heavy_users = (
        likes.groupBy("userid").count().filter(F.col("count") > heavy_user_likes)
    )
    ranked_users, heavy_user_count = number_rows(
        materialize(heavy_users), [F.desc("count"), "userid"], "seat"
    )
    bit_position_exprs = (
        f"(seat - 1) div {MASK_BITS} AS panel",
        f"int((seat - 1) % {MASK_BITS}) AS bit",
    )
    indexed_likes = balanced_join(
        likes,
        materialize(ranked_users.selectExpr("userid", *bit_position_exprs)),
        ["userid"],
        "left",
    )
    movie_stats = indexed_likes.groupBy("movieid").agg(
        F.count("*").alias("fans"),
        F.expr("bit_or(if(panel = 0, shiftleft(1L, bit), 0)) AS first_mask"),
        F.expr("count_if(panel > 0) AS later_fans"),
    )
    movie_stats = materialize(movie_stats.filter(F.col("fans") >= min_shared_fans))
    enriched_likes = materialize(balanced_join(indexed_likes, movie_stats, ["movieid"]))

    light_likes = enriched_likes.filter("panel IS NULL").drop("panel", "bit")
    cooccurrences = balanced_join(
        repartition_if_small(light_likes),
        _with_other_prefix(light_likes, "userid"),
        ["userid"],
    ).filter("movieid < other_movieid")
    pair_counts = (
        _to_candidate_pairs(cooccurrences)
        .groupBy(*PAIR, "all_fans", "shared_fans", "uncounted")
        .count()
    )
    pairs = pair_counts.selectExpr(
        "stack(2, movieid, other_movieid, other_movieid, movieid) AS (movieid, other_movieid)",
        "all_fans",
        "shared_fans + count AS shared_fans",
        "uncounted",
    ).filter(f"shared_fans + uncounted >= {min_shared_fans}")
    if heavy_user_count < min_shared_fans and heavy_user_count <= MASK_BITS:
        return Candidates(pairs, None)

    pairs = materialize(pairs)
    cutoff_pairs = _top_similar_pairs(pairs, count, min_shared_fans).filter(
        F.col("similar_rank") == count
    )
    thresholds = materialize(cutoff_pairs.selectExpr("movieid", "similarity AS floor"))
    light_candidates = balanced_join(pairs, thresholds, ["movieid"], "left").filter(
        _meets_threshold_sql("shared_fans + uncounted")
    )
    by_panel = enriched_likes.filter("panel IS NOT NULL").groupBy(
        *movie_stats.columns, "panel"
    )
    panels = materialize(by_panel.agg(F.expr("bit_or(shiftleft(1L, bit)) AS mask")))
    candidates = light_candidates.drop("floor").union(
        _heavy_user_candidates(panels, thresholds, count, min_shared_fans)
    )
    deduplicated = candidates.groupBy(*PAIR, "all_fans", "uncounted").agg(
        F.max("shared_fans").alias("shared_fans")
    )
    return Candidates(
        deduplicated,
        panels.filter("panel > 0") if heavy_user_count > MASK_BITS else None,
    )


def _heavy_user_candidates(
    panels: DataFrame, thresholds: DataFrame, count: int, min_shared_fans: int
) -> DataFrame:
    """Return pairs that could meet a movie's similarity threshold through heavy users alone.

    Each pair is emitted once, for its least active shared heavy user. The overlap is therefore bounded by each
    movie's `reach`: its number of fans ranked at or above that user. Among movies with identical heavy fans,
    fewer total fans means higher similarity, so only the first `count` are needed as targets, plus one because
    self-matches are excluded.
    """
    fan_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "panel", "mask")) for seed in range(2))
    ).alias("crowd")
    top_movies = top_n_per_group(
        panels.groupBy("movieid", "fans").agg(fan_set_hash),
        ["crowd"],
        ["fans", "movieid"],
        count + 1,
    )
    fans = panels.selectExpr(
        "*", "sum(bit_count(mask)) OVER (PARTITION BY movieid ORDER BY panel) AS reach"
    )
    fans = fans.selectExpr(
        "*",
        f"explode(filter(sequence(0, {MASK_BITS - 1}), i -> bit_get(mask, i) = 1)) AS bit",
    )
    fans = fans.withColumn(
        "reach", F.expr("reach - bit_count(shiftright(mask, bit + 1))")
    )
    fans = materialize(fans.filter(F.col("reach") >= min_shared_fans))

    probes = materialize(
        balanced_join(fans, thresholds, ["movieid"], "left").filter(
            "reach / fans >= coalesce(floor, 0)"
        )
    )
    targets = materialize(
        balanced_join(fans, top_movies.select("movieid"), ["movieid"])
    )
    cooccurrences = balanced_join(
        repartition_if_small(probes),
        _with_other_prefix(targets, "panel", "bit"),
        ["panel", "bit"],
    )
    deduplicated = cooccurrences.filter(
        "shiftright(mask & other_mask, bit) = 1 AND movieid != other_movieid"
    )
    return _to_candidate_pairs(
        deduplicated.filter(
            _meets_threshold_sql("least(reach, other_reach)", "fans + other_fans")
        )
    )


def _add_remaining_shared_fans(pairs: DataFrame, panels: DataFrame) -> DataFrame:
    masks = panels.select("movieid", "panel", "mask")
    with_left_mask = balanced_join(pairs.filter("uncounted > 0"), masks, ["movieid"])
    with_both_masks = balanced_join(
        with_left_mask, _with_other_prefix(masks, "panel"), ["other_movieid", "panel"]
    )
    panel_counts = with_both_masks.selectExpr(
        *PAIR, "all_fans", "bit_count(mask & other_mask)"
    )
    partial_counts = pairs.select(*PAIR, "all_fans", "shared_fans").union(panel_counts)
    return partial_counts.groupBy(*PAIR, "all_fans").agg(
        F.sum("shared_fans").alias("shared_fans")
    )


def _top_similar_pairs(pairs: DataFrame, count: int, min_shared_fans: int) -> DataFrame:
    eligible = pairs.filter(F.col("shared_fans") >= min_shared_fans)
    scored = eligible.withColumn(
        "similarity", F.expr("shared_fans / (all_fans - shared_fans)")
    )
    return top_n_per_group(
        scored,
        ["movieid"],
        [F.desc("similarity"), "other_movieid"],
        count,
        rank="similar_rank",
    )


def _meets_threshold_sql(shared_fans_sql: str, all_fans_sql: str = "all_fans") -> str:
    return f"({shared_fans_sql}) / ({all_fans_sql} - ({shared_fans_sql})) >= coalesce(floor, 0)"


def _with_other_prefix(df: DataFrame, *keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in keys}
    )


def _to_candidate_pairs(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.selectExpr(
        *PAIR,
        "fans + other_fans AS all_fans",
        "bigint(bit_count(first_mask & other_first_mask)) AS shared_fans",
        "least(later_fans, other_later_fans) AS uncounted",
    )
