"""Rating deduplication and train/test splitting."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.layouts.scheme import FIVE_STAR_SCHEME
from fragmentkit.plans.scratch import materialize


class TrainTestSplit(NamedTuple):
    training: DataFrame
    held_out: DataFrame


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating, by `load_seq`, for each user and movie."""
    valid_ratings = ratings.filter(FIVE_STAR_SCHEME.covers()).dropna(
        subset=["userid", "movieid"]
    )
    return valid_ratings.groupBy("userid", "movieid").agg(
        F.max_by("rating", "load_seq").alias("rating"),
        F.max("load_seq").alias("load_seq"),
    )


def hold_out_last(ratings: DataFrame, min_ratings: int = 5) -> TrainTestSplit:
    """Deduplicate ratings, then hold out the latest one for each user who has at least `min_ratings`."""
    deduplicated = materialize(get_latest_ratings(ratings))
    latest_per_user = deduplicated.groupBy("userid").agg(
        F.max_by("movieid", "load_seq").alias("movieid"),
        F.max_by("rating", "load_seq").alias("rating"),
        F.max("load_seq").alias("load_seq"),
        F.count("*").alias("size"),
    )
    held_out = materialize(
        latest_per_user.filter(F.col("size") >= min_ratings).drop("size")
    )
    training = deduplicated.join(held_out.select("load_seq"), "load_seq", "left_anti")
    return TrainTestSplit(training.drop("load_seq"), held_out.drop("load_seq"))
