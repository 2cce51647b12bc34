"""Tests that joins return the same rows as a plain Spark join and distribute hot keys across tasks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fragmentkit.functions.literals import create_literal_df
from fragmentkit.functions.salts import row_salt
from fragmentkit.operators import components, similarity
from fragmentkit.operators.joins import balanced_join, equi_join
from fragmentkit.operators.tagged_joins import join_relations
from fragmentkit.operators.verification import verify_join
from fragmentkit.plans import sizing
from fragmentkit.plans.scratch import materialize
from tests.comparing import assert_same_rows
from tests.helpers import explain_plan


def make_skewed_table(spark, value_col, hot_rows, cold_rows, key_type="bigint"):
    """Return a DataFrame with `hot_rows` rows for key 0 and `cold_rows` rows with unique or null keys."""
    key = f"cast(CASE WHEN id < {hot_rows} THEN 0 WHEN id % 10 != 0 THEN id - {hot_rows} + 1 END AS {key_type}) AS key"
    return spark.range(hot_rows + cold_rows).selectExpr(key, f"id AS {value_col}")


def compute_fingerprint(df):
    return df.agg(F.count("*"), F.sum(F.hash(*df.columns))).first()


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("left_hot", "right_hot", "how"),
    [
        (1_500_000, 1, "inner"),
        (2, 1_500_000, "inner"),
        (2000, 2000, "inner"),
        (1_500_000, 0, "left"),
    ],
)
def test_balanced_join_reduces_skew_and_matches_plain_join(
    spark, as_if_large, left_hot, right_hot, how
):
    left = make_skewed_table(spark, "a", left_hot, 3000)
    right = make_skewed_table(spark, "b", right_hot, 2000, "int")
    balanced = balanced_join(left, right, ["key"], how)
    plain = left.join(right, "key", how)
    assert balanced.columns == plain.columns and compute_fingerprint(
        balanced
    ) == compute_fingerprint(plain)
    assert (
        get_largest_partition_fraction(balanced)
        < 0.3
        < 0.9
        < get_largest_partition_fraction(plain)
    )
    assert explain_plan(balanced).count(") Exchange") == 2


@pytest.mark.parametrize("step", [1, -1], ids=["small right", "small left"])
def test_broadcast_join_repartitions_high_fan_out_rows(spark, monkeypatch, step):
    monkeypatch.setattr(sizing, "SMALLEST_SCAN_BYTES", 1)
    df_with_duplicates = make_skewed_table(spark, "a", 2000, 100_000).selectExpr(
        "key", "key AS a"
    )
    left, right = [
        df_with_duplicates,
        make_skewed_table(spark, "b", 500, 300, "int").toDF("count", "b"),
    ][::step]
    joined = equi_join(left, right, left.columns[0], right.columns[0])
    plain = left.join(right, F.col("key") == F.col("count"))
    assert joined.columns == plain.columns and compute_fingerprint(
        joined
    ) == compute_fingerprint(plain)
    assert (
        get_largest_partition_fraction(joined)
        < 0.2
        < 0.9
        < get_largest_partition_fraction(plain)
    )


def test_large_side_is_not_shuffled_when_fan_out_is_low(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SMALLEST_SCAN_BYTES", 1)
    joined = equi_join(
        make_skewed_table(spark, "a", 50_000, 50_000),
        make_skewed_table(spark, "b", 2, 3000),
        "key",
        "key",
    )
    assert ") Exchange" not in explain_plan(joined)


def test_join_relations_returns_all_pairs_when_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SMALLEST_SCAN_BYTES", 1)
    rows = [(tag, float(n >= 120), f"{tag}{n}") for tag in "RS" for n in range(123)]
    records = materialize(
        create_literal_df(spark, rows, "tag string, join_key double, line string")
    )
    expected = [
        (r[1], f"{r[2]}, {s[2]}")
        for r in rows[:123]
        for s in rows[123:]
        if r[1] == s[1]
    ]
    assert_same_rows(join_relations(records), expected)


def test_salt_is_deterministic_when_task_retry_reorders_rows(spark):
    df = spark.range(100, numPartitions=4)
    reordered_df = df.sortWithinPartitions(F.desc("id"))
    assert_same_rows(
        reordered_df.select("id", row_salt(reordered_df)), df.select("id", row_salt(df))
    )


def test_left_join_does_not_duplicate_left_rows(spark, as_if_large):
    left = make_skewed_table(spark, "a", 0, 100)
    right = make_skewed_table(spark, "b", 200_000, 50)
    assert_same_rows(
        balanced_join(left, right, ["key"], "left"), left.join(right, "key", "left")
    )


def test_join_without_hot_keys_is_a_plain_join(spark, as_if_large):
    assert "_tile" not in explain_plan(
        balanced_join(
            make_skewed_table(spark, "a", 5, 9000),
            make_skewed_table(spark, "b", 5, 9000),
            ["key"],
        )
    )


def test_equi_join_keeps_both_keys_and_renames_conflicting_columns(spark, as_if_large):
    left = make_skewed_table(spark, "key_right", 200_000, 10)
    right = make_skewed_table(spark, "b", 2, 10).toDF("KEY", "b")
    joined = equi_join(left, right, "key", "KEY")
    assert joined.columns == ["key", "key_right", "KEY_right_right", "b"]
    assert verify_join(left, right, joined, "key", "KEY").first().is_sound


@pytest.mark.parametrize(
    ("output", "report"),
    [
        ([(1, 1), (2, 2)], (2, 2, 0, 0, 0, True)),
        ([(1, 1), (1, 1)], (2, 2, 1, 1, 0, False)),
        ([(1, 1), (2, 2), (None, None)], (2, 3, 0, 0, 1, False)),
        ([(1, 2), (2, 1)], (2, 2, 2, 0, 2, False)),
    ],
)
def test_verify_join_detects_incorrect_output(spark, output, report):
    keys = spark.range(3).selectExpr("nullif(id, 0) AS id")
    pairs = spark.createDataFrame(output, ["id", "id_right"])
    assert_same_rows(verify_join(keys, keys, pairs, "id", "id"), [report])


def test_key_missing_from_one_relation_does_not_fan_out(spark):
    hot_df = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 'R', 'S') AS tag", "1D AS join_key", "string(id) AS line"
    )
    matched_df = spark.createDataFrame(
        [(tag, 2.0, tag.lower()) for tag in "TSR"], hot_df.schema
    )
    assert_same_rows(
        join_relations(hot_df.union(matched_df), ["R", "S", "T"]), [(2.0, "r, s, t")]
    )


def make_ratings(spark, liked_by):
    rows = [(user, movie, 4.0) for movie in liked_by for user in liked_by[movie]]
    return create_literal_df(
        spark, rows, "userid bigint, movieid bigint, rating double"
    )


def compute_expected_top_similar(liked_by, k):
    expected = []
    for a in liked_by:
        overlaps = {b: len(liked_by[a] & liked_by[b]) for b in liked_by if b != a}
        top_k = sorted(
            (-n / (len(liked_by[a]) + len(liked_by[b]) - n), b, n)
            for b, n in overlaps.items()
            if n >= 3
        )[:k]
        expected += [
            (a, rank, b, n, -score) for rank, (score, b, n) in enumerate(top_k, start=1)
        ]
    return expected


@pytest.mark.parametrize(
    ("heavy_user_likes", "mask_bits"), [(1000, 63), (8, 2), (8, 4), (0, 63)]
)
def test_similar_movies_are_exact_for_any_heavy_user_threshold(
    spark, monkeypatch, heavy_user_likes, mask_bits
):
    rng, liked_by = random.Random(8), defaultdict(set)
    for user in range(90):
        for movie in rng.sample(range(60), 50 if user < 6 else 4):
            liked_by[movie].add(user)
    monkeypatch.setattr(similarity, "MASK_BITS", mask_bits)
    result = similarity.similar_movies(
        make_ratings(spark, liked_by), count=3, heavy_user_likes=heavy_user_likes
    )
    assert_same_rows(result, compute_expected_top_similar(liked_by, 3))


def test_heavy_users_do_not_generate_quadratic_candidate_pairs(spark):
    rng, liked_by = random.Random(3), defaultdict(set)
    for user in range(200):
        for movie in rng.sample(range(1200), 520):
            liked_by[movie].add(user)
    for movie in range(1200):
        cohort_start = 1000 + movie // 12 * 150
        liked_by[movie].update(rng.sample(range(cohort_start, cohort_start + 150), 110))
    ratings = materialize(make_ratings(spark, liked_by))
    assert (
        similarity.find_candidates(ratings.drop("rating"), 10, 3, 500).pairs.count()
        < 200 * 520**2 / 30
    )
    assert_same_rows(
        similarity.similar_movies(ratings), compute_expected_top_similar(liked_by, 10)
    )


def test_users_who_like_every_movie_do_not_cause_cross_join(spark):
    ratings = spark.range(3 * 50_000).selectExpr(
        "id % 3 AS userid", "id div 3 AS movieid", "5D AS rating"
    )
    result = similarity.similar_movies(ratings, count=2)
    assert result.agg(
        F.count("*"), F.max("other_movieid"), F.min("similarity")
    ).first() == (100_000, 2, 1.0)


def test_connected_components_merge_across_tasks_and_chunks(spark, monkeypatch):
    nodes = random.Random(2).sample(range(-(2**62), 2**62, 2**20), 30_000)
    path, star = nodes[:25_000], nodes[25_000:]
    edges = [*zip(path, path[1:], strict=False), *((star[0], leaf) for leaf in star)]
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 1)
    result = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert dict(result.collect()) == dict.fromkeys(path, min(path)) | dict.fromkeys(
        star, min(star)
    )
