"""Movie recommendations based on user clustering.

Users are clustered by all the movies they have rated. Each cluster then ranks all movies by how many of its
members rated them, and each user gets the top-ranked movies they have not rated. No user is scored against the
full catalogue and there are no pairwise movie or user comparisons, so the cost is linear in the number of ratings.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fragmentkit.operators.joins import balanced_join
from fragmentkit.operators.ordering import number_rows
from fragmentkit.operators.selection import top_n_per_group
from fragmentkit.plans.scratch import materialize
from fragmentkit.plans.sizing import repartition_if_small

# Feature hashing dimension for movies. Signed hashing keeps user similarity unbiased.
NUM_FEATURES = 1 << 15
# Weight of a constant feature added to every user to prevent zero vectors.
COMMON_WEIGHT = 1e-3
# Weight of global popularity relative to a cluster's own rating counts, for a cluster of average size.
POPULARITY_WEIGHT = 0.2
# Rankings are searched in pages of this size, which bounds the length of every per-user array.
PAGE_SIZE = 64


def recommend_movies(
    training: DataFrame,
    users: DataFrame,
    count: int = 10,
    groups: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Return `count` unrated movies, with `pick_rank` and `score`, for each of the `users` found in `training`.

    `training` must have one row per user and movie. A user gets fewer movies only if fewer remain unrated.
    """
    ratings = materialize(training.select("userid", "movieid"))
    popularity = materialize(
        ratings.groupBy("movieid").agg(F.count("*").alias("raters"))
    )
    user_clusters = cluster_users(ratings, popularity, groups, seed)
    clustered_ratings = balanced_join(ratings, user_clusters, ["userid"])
    ranking = _rank_movies_per_cluster(clustered_ratings, popularity, groups)
    seen_ranks = balanced_join(
        clustered_ratings, ranking, ["taste", "movieid"], costly_left=True
    )
    unseen_ranks = _top_unseen_ranks(
        user_clusters.join(users, "userid", "left_semi"), seen_ranks, count
    )
    recommendations = balanced_join(
        unseen_ranks, ranking, ["taste", "place"], costly_left=True
    )
    return recommendations.select("userid", "pick_rank", "movieid", "score")


def cluster_users(
    ratings: DataFrame, popularity: DataFrame, groups: int, seed: int
) -> DataFrame:
    """Cluster users on all their ratings and return each user's cluster id (`taste`) and movie count (`rated`)."""
    # Down-weight popular movies, which are less informative. A movie with one rater links no users and gets zero weight.
    weighted = balanced_join(ratings, popularity, ["movieid"]).selectExpr(
        "userid",
        f"int(pmod(xxhash64(movieid), {NUM_FEATURES})) AS feature",
        "signum(xxhash64(movieid)) * sqrt(raters - 1) / raters AS weight",
    )
    entries = weighted.groupBy("userid", "feature").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("rated")
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("feature", "weight"))).alias(
        "entries"
    )
    sparse_sql = f"""struct(0Y AS type, {NUM_FEATURES + 1} AS size, array_append(entries.feature, {NUM_FEATURES}) AS indices,
        array_append(entries.weight, {COMMON_WEIGHT}D) AS values) AS features"""
    users = entries.groupBy("userid").agg(F.sum("rated").alias("rated"), sorted_entries)
    vector = F.from_json(
        F.to_json(F.struct(F.expr(sparse_sql))),
        StructType().add("features", VectorUDT()),
    )["features"]
    profiles = materialize(users.select("userid", "rated", vector.alias("features")))
    if profiles.isEmpty():
        return profiles.selectExpr("userid", "rated", "0 AS taste")
    kmeans = KMeans(
        k=groups, seed=seed, initMode="random", maxIter=10, distanceMeasure="cosine"
    )
    clustered = kmeans.fit(repartition_if_small(profiles)).transform(profiles)
    return materialize(clustered.selectExpr("userid", "rated", "prediction AS taste"))


def _rank_movies_per_cluster(
    clustered_ratings: DataFrame, popularity: DataFrame, groups: int
) -> DataFrame:
    """Return the `score` and zero-based rank (`place`) of every movie in every cluster."""
    baseline = popularity.selectExpr(
        f"explode(sequence(0, {groups - 1})) AS taste",
        "movieid",
        "raters",
        "0 AS votes",
    )
    score = F.expr(
        f"sum(votes) + sum(raters) * {POPULARITY_WEIGHT}D / {groups} AS score"
    )
    scores = (
        baseline.union(clustered_ratings.selectExpr("taste", "movieid", "0", "1"))
        .groupBy("taste", "movieid")
        .agg(score)
    )
    ranked, total_rows = number_rows(
        scores, ["taste", F.desc("score"), "movieid"], "place"
    )
    return materialize(
        ranked.withColumn(
            "place", F.expr(f"place - 1 - taste * {total_rows // groups}L")
        )
    )


def _top_unseen_ranks(
    user_clusters: DataFrame, seen_ranks: DataFrame, count: int
) -> DataFrame:
    """Return each user's top `count` unseen ranks. With n ratings, only the first n + `count` need to be searched."""
    seen_in_range = seen_ranks.filter(f"place < rated + {count}").withColumn(
        "page", F.expr(f"place div {PAGE_SIZE}")
    )
    seen_pages = seen_in_range.groupBy("userid", "page").agg(
        F.collect_list("place").alias("seen")
    )
    pages = user_clusters.selectExpr(
        "userid",
        "taste",
        f"explode(sequence(0, (rated + {count} - 1) div {PAGE_SIZE})) AS page",
    )
    page_ranks_sql = f"sequence(page * {PAGE_SIZE}, page * {PAGE_SIZE} + least(size(seen) + {count}, {PAGE_SIZE}) - 1)"
    unseen_ranks = (
        pages.join(seen_pages, ["userid", "page"], "left")
        .withColumn("seen", F.expr("coalesce(seen, array())"))
        .selectExpr(
            "userid", "taste", f"explode(array_except({page_ranks_sql}, seen)) AS place"
        )
    )
    return top_n_per_group(unseen_ranks, ["userid"], ["place"], count, rank="pick_rank")
