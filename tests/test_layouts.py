"""Tests for range and round-robin layouts: partitioning, inserts, lookups, validation and maintenance."""

import math
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fragmentkit.errors import IntegrityError
from fragmentkit.layouts.audit import (
    check_layouts,
    verify_fragmentation,
    verify_rotation,
)
from fragmentkit.layouts.compaction import compact_fragments, repartition_one_per_key
from fragmentkit.layouts.lookup import point_query, range_query, format_report_lines
from fragmentkit.layouts.maintenance import rebalance, repair, resize
from fragmentkit.layouts.range_layout import RangeLayout
from fragmentkit.layouts.round_robin import RoundRobinState, RoundRobinLayout
from fragmentkit.layouts.scheme import FIVE_STAR_SCHEME, RangeScheme
from fragmentkit.sources import keyed
from fragmentkit.sources.locations import Location
from fragmentkit.sources.warehouse import FILE
from tests.comparing import assert_same_rows
from tests.helpers import RATINGS, with_task_failure, only_bucket_readable, explain_plan

HALF_STEP_RATINGS = [(step * 10_000, 1, 100 + step, step / 2) for step in range(11)]


@pytest.fixture
def ratings(spark):
    return spark.createDataFrame(HALF_STEP_RATINGS, RATINGS)


@pytest.fixture
def by_range(warehouse):
    return RangeLayout(warehouse, "by_range")


@pytest.fixture
def dealt(warehouse):
    return RoundRobinLayout(warehouse, "dealt")


def collect_fragments(df):
    return [row.fragment for row in df.orderBy("load_seq").collect()]


@pytest.mark.parametrize("count", [1, 5, 9, 11, 12, 61, 200])
def test_half_step_routing_matches_exact_arithmetic(ratings, count):
    expected = [
        max(math.ceil(Fraction(rating) * count / 5) - 1, 0)
        for *_, rating in HALF_STEP_RATINGS
    ]
    assert collect_fragments(RangeScheme.equal_width(count).route(ratings)) == expected


@given(st.integers(1, 40), st.floats(-1, 6), st.floats(-1, 6))
def test_overlapping_returns_fragments_intersecting_range(count, low, high):
    edges = RangeScheme.equal_width(count).edges
    expected = [
        i
        for i in range(count)
        if low <= min(high, edges[i + 1]) and (high > edges[i] or high == i == 0)
    ]
    assert list(RangeScheme(edges).overlapping(low, high)) == expected


@pytest.mark.parametrize("count", [0, -1, 2.5, True, "5", None])
def test_invalid_fragment_count_writes_nothing(
    warehouse, by_range, dealt, ratings, count
):
    with pytest.raises(ValueError):
        by_range.create(ratings, RangeScheme.equal_width(count))
    with pytest.raises(ValueError):
        dealt.create(ratings, "load_seq", count)
    assert not Path(warehouse.path).exists()


def test_create_overwrites_layout_atomically(by_range, ratings):
    by_range.create(ratings, RangeScheme.equal_width(2))
    by_range.create(ratings)
    with pytest.raises(Exception, match="planned failure"):
        by_range.create(with_task_failure(ratings), RangeScheme.equal_width(3))
    assert by_range.scheme() == FIVE_STAR_SCHEME
    assert_same_rows(by_range.reconstruct(), HALF_STEP_RATINGS)
    by_range.drop()
    assert by_range.warehouse.tables() == []


def test_create_writes_one_file_per_fragment(spark, by_range):
    df = spark.range(2000, numPartitions=8).selectExpr("id % 50 / 10 AS rating")
    by_range.create(df, RangeScheme.equal_width(25))
    assert len(by_range.rows().inputFiles()) == 25 and by_range.rows().count() == 2000


def test_round_robin_is_independent_of_input_partitioning_and_order(
    dealt, ratings, as_if_large
):
    for input_df in (
        ratings.coalesce(1),
        ratings.repartition(7),
        ratings.orderBy(F.desc("load_seq")),
    ):
        dealt.create(input_df, "load_seq", 3)
        assert collect_fragments(dealt.rows()) == [i % 3 for i in range(11)]
        assert dealt.rotation().next_insert == 2
    assert_same_rows(dealt.reconstruct(), HALF_STEP_RATINGS)


def test_batch_insert_matches_single_row_inserts(spark, warehouse, ratings):
    schema = "insert_id bigint, rating double"
    inserts = [(1, 2.5), (4, None), (1, 2.5), (9, 0.0)]
    for name, batches in (("batch", [inserts]), ("single", [[row] for row in inserts])):
        by_range = RangeLayout(warehouse, f"{name}_range")
        round_robin = RoundRobinLayout(warehouse, f"{name}_dealt")
        by_range.create(ratings.limit(1), RangeScheme.equal_width(12))
        round_robin.create(ratings, "load_seq", 4)
        for batch in batches:
            by_range.insert(spark.createDataFrame(batch, schema), "insert_id")
            round_robin.insert(spark.createDataFrame(batch, schema), "insert_id")
        assert_same_rows(
            by_range.rows().select("insert_id", "fragment"), [(None, 0), (1, 5), (9, 0)]
        )
        assert_same_rows(warehouse.read(f"{name}_range_rejected"), [(4, None)])
        assert_same_rows(
            round_robin.rows().select("insert_id", "fragment").dropna(),
            [(1, 3), (4, 0), (9, 1)],
        )


def test_lookups_report_full_fragment_name_and_prune_partitions(
    by_range, dealt, ratings
):
    by_range.create(ratings, RangeScheme.equal_width(12))
    dealt.create(ratings, "load_seq", 12)
    report_df = format_report_lines(point_query([by_range, dealt], 5).drop("load_seq"))
    assert_same_rows(
        report_df,
        [("RangeRatingsPart11,1,110,5.0",), ("RoundRobinRatingsPart10,1,110,5.0",)],
    )
    plan = explain_plan(range_query([by_range], 1.5, 3.5))
    (partition_filters,) = (
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert ">= 3)" in partition_filters and "<= 8)" in partition_filters
    assert "GreaterThanOrEqual(rating,1.5)" in plan and "Exchange" not in plan
    for low, high, expected_count in (
        (1.5, 3.5, 10),
        (3, 2, 0),
        (-9, 9, 22),
        (1, math.nan, 0),
    ):
        assert range_query([by_range, dealt], low, high).count() == expected_count


def test_upsert_moves_updated_rows_and_ignores_stale_updates(spark, by_range, ratings):
    by_range.create(ratings)
    updates_df = spark.createDataFrame(
        [(999_999, 1, 100, 4.5), (-1, 1, 105, 0.0), (5, 2, 100, 1.5)], RATINGS
    )
    for _ in range(2):
        by_range.upsert(updates_df, ["userid", "movieid"], ["load_seq"])
        assert_same_rows(
            by_range.reconstruct(),
            [(999_999, 1, 100, 4.5), (5, 2, 100, 1.5), *HALF_STEP_RATINGS[1:]],
        )
        check_layouts(by_range.reconstruct(), 5, by_range)


def test_small_upsert_reads_and_rewrites_only_affected_bucket(
    spark, warehouse, by_range, monkeypatch
):
    def upsert(userid):
        update_df = spark.sql(
            f"SELECT 1L AS load_seq, {userid} AS userid, 0L AS movieid, 5D AS rating"
        )
        by_range.upsert(update_df, ["userid", "movieid"], ["load_seq"])

    monkeypatch.setattr(keyed, "BUCKET_BYTES", 8000)
    by_range.create(
        spark.range(20_000).selectExpr(
            "0L AS load_seq", "id AS userid", "0L AS movieid", "1D AS rating"
        )
    )
    upsert(7)
    with only_bucket_readable(warehouse, "by_range", "userid = 8"):
        upsert(8)
    assert_same_rows(
        by_range.rows().filter("fragment != 0"), [(1, 7, 0, 5.0, 4), (1, 8, 0, 5.0, 4)]
    )
    assert by_range.rows().count() == 20_000


def test_compaction_merges_only_small_files(spark, warehouse, monkeypatch):
    def get_file_stats():
        counts_df = (
            warehouse.read_with_files("layout").groupBy(FILE, "fragment").count()
        )
        return {name: (fragment, size) for name, fragment, size in counts_df.collect()}

    sizes = {
        (0, 0): 25,
        (1, 0): 5,
        (0, 1): 4,
        (1, 1): 4,
        (2, 1): 4,
        (3, 1): 4,
        (4, 1): 4,
        (5, 1): 3,
        (0, -9): 1,
    }
    df = spark.createDataFrame(
        list(Counter(sizes).elements()), "batch int, fragment int"
    )
    warehouse.replace("layout", repartition_one_per_key(df, df.columns), "fragment")
    before = get_file_stats()
    assert sorted(before.values()) == sorted(
        (fragment, size) for (_, fragment), size in sizes.items()
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "publish_text", lambda *_: 1 / 0)
        compact_fragments(warehouse, "layout", 10)
    assert get_file_stats() == before

    compact_fragments(warehouse, "layout", 10)
    after = get_file_stats()
    assert sorted(after[name] for name in after.keys() & before) == [
        (-9, 1),
        (0, 5),
        (0, 25),
    ]
    assert sorted(after[name] for name in after.keys() - before) == [
        (1, 3),
        (1, 10),
        (1, 10),
    ]
    assert_same_rows(warehouse.read("layout"), df)
    compact_fragments(warehouse, "layout", 10)
    assert get_file_stats() == after


def test_validation_enforces_requested_fragment_count(by_range, dealt, ratings):
    by_range.create(ratings, RangeScheme.equal_width(4))
    dealt.create(ratings, "load_seq", 4)
    check_layouts(ratings, 4, by_range, dealt)
    for layout in (by_range, dealt):
        with pytest.raises(IntegrityError, match="asked for"):
            check_layouts(ratings, 5, layout)
    assert [
        verify_rotation(ratings, dealt.rows(), count).first().is_sound
        for count in (4, 5)
    ] == [True, False]


def test_round_robin_rejects_null_sequence_value(warehouse, dealt, ratings):
    with pytest.raises(ValueError, match="load_seq"):
        dealt.create(
            ratings.withColumn("load_seq", F.expr("if(rating = 1, NULL, load_seq)")),
            "load_seq",
        )
    assert warehouse.tables() == []


def test_detects_missing_and_duplicate_rows_when_counts_match(ratings):
    stored_df = FIVE_STAR_SCHEME.route(
        ratings.filter("movieid != 100").union(ratings.filter("movieid = 101"))
    )
    report_df = verify_fragmentation(ratings, stored_df, 5, FIVE_STAR_SCHEME.fragment())
    assert_same_rows(report_df, [(11, 11, 1, 1, 0, 0, False, False, False)])


def test_misplaced_rows_are_detected_and_repaired_in_place(by_range, ratings):
    by_range.adopt(ratings.withColumn("fragment", F.lit(4)), FIVE_STAR_SCHEME)
    assert point_query([by_range], 0.5).first().fragment_name == "RangeRatingsPart4"
    with pytest.raises(IntegrityError):
        check_layouts(ratings, 5, by_range)
    assert repair(by_range.rows(), by_range, ratings, FIVE_STAR_SCHEME).count() == 18
    assert repair(by_range.rows(), by_range, ratings, FIVE_STAR_SCHEME).count() == 0


def test_resize_in_place_quarantines_out_of_range_rows(warehouse, by_range, ratings):
    by_range.create(ratings, RangeScheme.equal_width(2))
    moves_df = resize(by_range.rows(), by_range, RangeScheme((1.0, 2.0, 5.0)))
    assert_same_rows(moves_df, [(0, -1, 2), (0, 0, 3), (0, 1, 1), (1, 1, 5)])
    assert warehouse.read("by_range_rejected").count() == 2
    check_layouts(ratings, 2, by_range)


@pytest.mark.parametrize(
    "sizes", [{0: 3, 1: 2, 2: 2}, {2: 50}, {-4: 2, 0: 30, 1: 1, 2: 40, 7: 3}]
)
def test_rebalance_minimizes_moves_with_duplicate_rows(
    spark, dealt, sizes, as_if_large
):
    stored_df = spark.createDataFrame(
        [(1.0, f) for f in Counter(sizes).elements()], "rating double, fragment int"
    )
    moves_df = rebalance(stored_df, dealt, 3)
    check_layouts(stored_df.drop("fragment"), 3, dealt)
    target_sizes = Counter(dict(enumerate(dealt.rotation().sizes())))
    assert (
        moves_df.filter("old_fragment != new_fragment").count()
        == (Counter(sizes) - target_sizes).total()
    )


def test_unbalanced_round_robin_layout_fails_validation(dealt, ratings):
    dealt.adopt(ratings.withColumn("fragment", F.lit(0)), RoundRobinState(2, 11))
    with pytest.raises(IntegrityError, match="sizes"):
        check_layouts(ratings, 2, dealt)
