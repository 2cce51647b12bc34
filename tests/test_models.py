"""Tests for model edge cases: hot keys, heavy users, data leakage and too few distinct locations."""

import random

import pytest

from fragmentkit.models.categories import predict_categories
from fragmentkit.models.offsets import KeyedRatings, fit_biases
from fragmentkit.models.recommendations import recommend_movies, cluster_users
from fragmentkit.models.regions import assign_business_regions
from fragmentkit.models.training import hold_out_last
from tests.comparing import assert_same_rows, connect
from tests.helpers import RATINGS, explain_plan
from tests.open_results import check_business_regions, reference_movie_scores


def test_training_set_excludes_all_versions_of_held_out_rating(spark):
    rows = [(seq, 1, seq, 3.0) for seq in range(5)] + [
        (9, 1, 2, 1.0),
        (10, 1, 7, 9.0),
        (11, 2, 2, 4.0),
    ]
    train_df, holdout_df = hold_out_last(spark.createDataFrame(rows, RATINGS))
    assert_same_rows(holdout_df, [(1, 2, 1.0)])
    assert_same_rows(
        train_df, [(1, 0, 3.0), (1, 1, 3.0), (1, 3, 3.0), (1, 4, 3.0), (2, 2, 4.0)]
    )


def test_salting_hot_keys_leaves_biases_unchanged(spark, as_if_large):
    rng = random.Random(9)
    pairs = (
        {(0, i) for i in range(300)}
        | {(i, 0) for i in range(300)}
        | {(i, i * 7 % 300) for i in range(300)}
    )
    ratings = [(user, movie, rng.randint(0, 10) / 2) for user, movie in sorted(pairs)]
    model = fit_biases(
        spark.createDataFrame(ratings, ["userid", "movieid", "rating"]),
        sweeps=3,
        partition_rows=10,
    )
    assert_same_rows(model.movie_scores(), reference_movie_scores(ratings, sweeps=3))
    cold_start_df = model.predict(
        spark.createDataFrame([(-1, -1)], ["userid", "movieid"])
    )
    assert cold_start_df.first().predicted_rating == model.mean


def test_bias_join_does_not_reshuffle_ratings(spark):
    ratings_df = spark.range(90).selectExpr("id % 30 AS userid", "id AS movieid")
    by_user = KeyedRatings(ratings_df, "userid", partitions=3, total=90)
    plan = explain_plan(
        by_user.join(spark.range(30).toDF("userid").repartition(8, "userid"))
    )
    assert "ENSURE_REQUIREMENTS" not in plan


def test_recommends_remaining_unrated_movies_to_heavy_user(spark):
    rated_pairs = [(1, movie) for movie in range(697)] + [
        (2, movie) for movie in range(690, 700)
    ]
    train_df = spark.createDataFrame(
        rated_pairs + [(3, movie) for movie in range(700)], ["userid", "movieid"]
    )
    recs = recommend_movies(train_df, train_df.select("userid").distinct()).collect()
    assert sorted(rec.movieid for rec in recs if rec.userid == 1) == [697, 698, 699]
    assert sorted((rec.userid, rec.pick_rank) for rec in recs if rec.userid > 1) == [
        (2, r) for r in range(1, 11)
    ]


def test_clustering_separates_users_by_long_tail_movies(spark):
    popular_df = spark.range(60 * 2100).selectExpr(
        "id % 60 AS userid", "id div 60 AS movieid"
    )
    long_tail_df = spark.range(60 * 600).selectExpr(
        "id % 60 AS userid", "3000 + id % 2 * 1000 + id div 60 AS movieid"
    )
    df = popular_df.union(long_tail_df.filter("xxhash64(userid, movieid) > 0"))
    assignments = cluster_users(
        df, df.groupBy("movieid").count().toDF("movieid", "raters"), groups=6, seed=0
    ).collect()
    even_clusters, odd_clusters = (
        {row.taste for row in assignments if row.userid % 2 == parity}
        for parity in (0, 1)
    )
    assert len(assignments) == 60 and not even_clusters & odd_clusters


def test_category_prediction_has_no_label_leakage(spark):
    rows = [(i, f"word{i}", [f"only{i}"]) for i in range(50)] + [(99, " WORD7 ", None)]
    predictions = predict_categories(
        spark.createDataFrame(rows, ["business_id", "name", "categories"])
    ).collect()
    assert not any(
        row.predicted_category == f"only{row.business_id}" for row in predictions
    )
    assert max(predictions) == (99, False, "only7")


@pytest.mark.parametrize("places", [1, 3, 5])
def test_few_nearby_locations_get_one_region_each(spark, places):
    df = spark.range(60).selectExpr(
        "id AS business_id", f"id % {places} / 1e5 AS latitude", "180 AS longitude"
    )
    assert assign_business_regions(df).select("region_no").distinct().count() == places


def test_region_clustering_converges_within_single_town(spark, tmp_path):
    coordinate_exprs = "40 + rand(1) / 9 AS latitude", "50 + rand(2) / 3 AS longitude"
    businesses_df = spark.range(2000, numPartitions=2).selectExpr(
        "id AS business_id", *coordinate_exprs
    )
    businesses_df.write.parquet(f"{tmp_path}/businesses.parquet")
    with connect(tmp_path) as conn:
        conn.register("result", assign_business_regions(businesses_df).toArrow())
        check_business_regions(conn)
