"""Baseline predictor that models a rating as the global mean plus a movie bias and a user bias."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.layouts.scheme import HIGHEST_RATING, LOWEST_RATING
from fragmentkit.operators.joins import balanced_join
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import cached, materialize
from fragmentkit.plans.sizing import shuffle_partitions

# Each iteration scans every partition twice, so avoid over-partitioning small inputs.
MIN_PARTITION_ROWS = 100_000
# Maximum ratings per partition for an in-memory hash join. A partition never has more biases than ratings.
MAX_HASHED_ROWS = 4_000_000


class BiasModel(NamedTuple):
    """Fitted biases. `users` and `movies` each have an ID column, `rating_count` and the bias as `offset`."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def movie_scores(self) -> DataFrame:
        """Return each movie's `adjusted_score`, the expected rating from a user with zero bias."""
        return self.movies.select(
            "movieid",
            "rating_count",
            (F.col("offset") + self.mean).alias("adjusted_score"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating` to (`userid`, `movieid`) pairs. Unknown users and movies get a bias of zero."""
        users = self.users.selectExpr("userid", "offset AS _user")
        movies = self.movies.selectExpr("movieid", "offset AS _movie")
        with_user_bias = balanced_join(pairs, users, ["userid"], "left")
        with_biases = balanced_join(
            with_user_bias, movies, ["movieid"], "left", costly_left=True
        )
        prediction = F.expr("coalesce(_user, 0) + coalesce(_movie, 0)") + self.mean
        clipped = F.greatest(
            F.lit(LOWEST_RATING), F.least(F.lit(HIGHEST_RATING), prediction)
        )
        return with_biases.select(*pairs.columns, clipped.alias("predicted_rating"))


def fit_biases(
    ratings: DataFrame,
    sweeps: int = 10,
    damping: float = 5.0,
    partition_rows: int = MIN_PARTITION_ROWS,
) -> BiasModel:
    """Fit user and movie biases by alternating least squares, with user biases initialized to 0.

    Expects one rating per user and movie. Each of the `sweeps` iterations updates the movie biases, then the user
    biases. A bias is the sum of its ratings' residuals after subtracting the other biases, divided by the rating
    count plus `damping`. Ratings are shuffled once by user and once by movie; after that, only biases and partial
    sums are shuffled.
    """
    require_positive_int(sweeps, "sweeps")
    spark = ratings.sparkSession
    ratings = materialize(ratings.select("userid", "movieid", "rating"))
    total, mean = ratings.agg(F.count("*"), F.avg("rating")).first()
    mean = (LOWEST_RATING + HIGHEST_RATING) / 2 if mean is None else mean
    residuals = ratings.select(
        "userid", "movieid", (F.col("rating") - mean).alias("residual")
    )
    partitions = min(shuffle_partitions(spark), total // partition_rows + 1)
    by_user, by_movie = run_concurrently(
        spark,
        lambda: KeyedRatings(residuals, "userid", partitions, total),
        lambda: KeyedRatings(residuals, "movieid", partitions, total),
    )
    bias = F.expr("sum(residual - offset)") / (F.count("*") + damping)
    aggs = F.count("*").alias("rating_count"), bias.alias("offset")

    with cached(by_user.rows), cached(by_movie.rows):
        run_concurrently(spark, by_user.rows.count, by_movie.rows.count)
        with_user_bias = residuals.withColumn("offset", F.lit(0.0))
        for _ in range(sweeps):
            movie_biases = materialize(with_user_bias.groupBy("movieid").agg(*aggs))
            user_biases = by_movie.join(movie_biases).groupBy("userid").agg(*aggs)
            with_user_bias = by_user.join(user_biases)
        return BiasModel(mean, materialize(user_biases), movie_biases)


class KeyedRatings:
    """Ratings partitioned by a join key for repeated joins with that key's biases.

    To handle skew, hot keys (those with more ratings than the average partition) are salted across all partitions.
    There cannot be more hot keys than partitions.
    """

    def __init__(self, residuals: DataFrame, key: str, partitions: int, total: int):
        hot_key_counts = (
            residuals.groupBy(key).count().filter(F.col("count") > total / partitions)
        )
        hot_keys = [row[key] for row in hot_key_counts.collect()]
        self._partitions = partitions
        self._strategy = (
            "shuffle_hash" if total / partitions <= MAX_HASHED_ROWS else "merge"
        )
        self._salts = F.when(F.col(key).isin(hot_keys), partitions).otherwise(1)
        self._on = [key, "salt"] if hot_keys else [key]
        if hot_keys:
            residuals = residuals.withColumn(
                "salt", F.pmod(F.xxhash64("userid", "movieid"), self._salts).cast("int")
            )
        self.rows = residuals.repartition(partitions, *self._on)

    def join(self, biases: DataFrame) -> DataFrame:
        if "salt" in self._on:
            biases = biases.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), self._salts - 1))
            )
        # Co-partition the biases explicitly; otherwise Spark may reshuffle the ratings to match them.
        return self.rows.join(
            biases.repartition(self._partitions, *self._on).hint(self._strategy),
            self._on,
        )
