"""Queries that train and apply models on the ratings and businesses tables."""

from pyspark.sql import DataFrame, SparkSession

from fragmentkit.models import categories, recommendations, regions
from fragmentkit.models.offsets import fit_biases
from fragmentkit.models.training import get_latest_ratings, hold_out_last
from fragmentkit.queries.inputs import read_table


def adjusted_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's score adjusted for user bias, fitted over ten iterations."""
    return fit_biases(
        get_latest_ratings(read_table(spark, data_dir, "ratings"))
    ).movie_scores()


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's held-out last rating with its prediction from a model trained on all other ratings."""
    training, held_out = hold_out_last(read_table(spark, data_dir, "ratings"))
    return fit_biases(training, sweeps=2, damping=2.0).predict(held_out)


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies to each user whose last rating is held out for evaluation."""
    training, held_out = hold_out_last(read_table(spark, data_dir, "ratings"))
    return recommendations.recommend_movies(training, held_out.select("userid"))


def predict_business_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each named business's category from its name, using a model not trained on that business."""
    return categories.predict_categories(read_table(spark, data_dir, "businesses"))


def business_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each business to the nearest of five geographic cluster centroids."""
    return regions.assign_business_regions(read_table(spark, data_dir, "businesses"))
