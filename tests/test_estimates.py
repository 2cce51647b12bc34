"""Tests for sketches, sampling and key bucketing on inputs that are larger or more skewed than the sample tables."""

import math

import pytest
from pyspark.sql import functions as F

from fragmentkit.operators.buckets import equal_width_bucket, split_overloaded_buckets
from fragmentkit.operators.estimates import (
    estimate_join_size,
    find_heavy_hitters,
    estimate_sort_boundaries,
    stratified_sample,
)
from tests.comparing import assert_same_rows


def test_sort_boundaries_are_within_error_bound_on_large_input(spark):
    boundaries = estimate_sort_boundaries(
        spark.range(2_000_000).selectExpr("double(id * 7919 % 2000000) AS key"), "key"
    ).collect()
    assert len(boundaries) == 99 and all(
        abs(row.boundary - row.boundary_no * 20_000) <= 2000 for row in boundaries
    )


def test_finds_heavy_hitter_at_threshold_among_rare_keys(spark):
    df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 3 = 0 THEN -2 ELSE id END AS key"
    )
    assert_same_rows(
        find_heavy_hitters(df, "key"), [(-1, 1000, 500_000), (-2, 166_333, 500_000)]
    )


@pytest.mark.parametrize(
    ("left_key", "right_key", "pairs"),
    [
        ("id", "id div 2", 300_000),
        ("if(id < 1000, 0, id)", "if(id < 100000, 0, id)", 100_200_000),
        ("id", "2 - id", 3),
    ],
)
def test_join_size_estimate_is_within_ten_percent(spark, left_key, right_key, pairs):
    left, right = (
        spark.range(300_000).selectExpr(f"{key} AS key")
        for key in (left_key, right_key)
    )
    assert estimate_join_size(left, right, "key").first() == (
        300_000,
        300_000,
        pytest.approx(pairs, rel=0.1),
    )


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    df = spark.range(100_051).selectExpr("id", "int(id >= 100001) AS part")
    sample = stratified_sample(df, "part", "id")
    assert_same_rows(
        sample.groupBy("part").agg(F.count("*"), F.sum("weight")),
        [(0, 1001, 100_001.0), (1, 1, 50.0)],
    )
    assert 450 <= sample.filter("id < 50000").count() <= 550
    assert_same_rows(stratified_sample(df.repartition(3), "part", "id"), sample)


@pytest.mark.parametrize(
    ("keys", "buckets"),
    [
        ([0.0, 0.5, 1.0, 4.0, 5.0], [0, 0, 1, 4, 4]),
        ([7, 7], [4, 4]),
        ([2**62, 2**62 + 1, 2**62 + 3], [0, 1, 4]),
    ],
)
def test_bucket_lower_bound_is_inclusive(spark, keys, buckets):
    invalid_rows = [(None,), (math.nan,)] if isinstance(keys[0], float) else [(None,)]
    df = spark.createDataFrame([(key,) for key in keys] + invalid_rows, ["key"])
    assert_same_rows(equal_width_bucket(df, "key"), zip(keys, buckets, strict=True))


def test_single_key_is_never_split(spark):
    assert_same_rows(
        split_overloaded_buckets(spark.range(9).selectExpr("4L AS key"), "key"),
        [("", 4, 4, 9)],
    )
