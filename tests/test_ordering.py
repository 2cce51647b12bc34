"""Tests for row numbering, prefix sums and selection by rank."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fragmentkit.operators import ordering
from fragmentkit.operators.ordering import (
    number_by_sequence,
    number_in_file_order,
    number_rows,
    sort_rows,
    with_prefix_sums,
)
from fragmentkit.operators.selection import top_n_per_group, keys_at_ranks
from fragmentkit.operators.verification import verify_sort
from fragmentkit.session import overridden
from fragmentkit.sources.ratings import load_ratings
from tests.comparing import assert_same_rows
from tests.helpers import explain_plan, write_files


def test_duplicate_rows_are_sorted_across_multiple_partitions(spark, as_if_large):
    df = spark.range(24_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 12000, id) AS key"
    )
    numbered_df, total = number_rows(df, ["key"])
    rows = sorted(numbered_df.withColumn("task", F.spark_partition_id()).collect())
    assert [row.position for row in rows] == list(
        range(1, total + 1)
    ) and total == 24_000
    assert [row.key for row in rows] == sorted(row.key for row in df.collect())
    assert len({row.task for row in rows if row.key == 12_000}) >= 4


def test_sort_puts_nan_last_and_drops_or_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(math.nan,), (None,), (math.inf,), (-1.0,)], "`a.key` double"
    )
    expected = [(1, -1.0), (2, math.inf), (3, math.nan)]
    assert_same_rows(sort_rows(df, "a.key"), expected)
    assert_same_rows(sort_rows(df, "a.key", keep_nulls=True), [*expected, (4, None)])
    with pytest.raises(ValueError, match="position"):
        sort_rows(df.toDF("position"), "position")


@pytest.mark.parametrize(
    "spacing",
    ["id", "(id - 2000) * 4000000000000000", "if(id = 0, -9000000000000000000, id)"],
)
def test_number_by_sequence_avoids_skew_for_any_spacing(
    spark, as_if_large, monkeypatch, spacing
):
    monkeypatch.setattr(ordering, "SMALL_BLOCK_ROWS", 10)
    numbered_df, total = number_by_sequence(
        spark.range(4000).selectExpr("id", f"{spacing} AS sequence"), "sequence"
    )
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert total == 4000 and all(row.position == row.id + 1 for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 1300


def test_prefix_sums_span_partitions_and_can_exceed_64_bits(spark, as_if_large):
    df = spark.range(100).selectExpr(
        "id", "cast(id AS decimal(10,0)) * 1000000000000000000 AS size"
    )
    prefix_sums_df, totals = with_prefix_sums(df, ["id"], {"before": "size"})
    expected = list(accumulate((i * 10**18 for i in range(100)), initial=0))
    assert [row.before for row in sorted(prefix_sums_df.collect())] + [
        totals["size"]
    ] == expected


def test_file_order_is_preserved_across_files_and_splits(
    spark, warehouse, tmp_path, as_if_large
):
    # Every second line is a synthetic malformed record.
    files = {
        f"r{n}.dat": "".join(f"{n * 300 + i}::1::1::1\njunk\n" for i in range(300))
        for n in range(12)
    }
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        load_ratings(
            warehouse,
            "ratings",
            write_files(tmp_path / "in", files),
            keep_file_order=True,
        )
    numbered = number_in_file_order(warehouse.read("ratings"))
    assert_same_rows(
        numbered.rows.select("position", "userid"), [(i + 1, i) for i in range(3600)]
    )


@pytest.mark.parametrize("sortable_rows", [100, 10_000])
def test_keys_at_ranks_are_exact_with_ties_and_large_ids(spark, sortable_rows):
    rng = random.Random(5)
    sizes = {0: 3000, 1: 2000, 4: 2000, 9: 1}
    ranks = {0: 1500, 1: 1, 4: 2000, 9: 1}
    keys = {
        g: [(rng.choice([0.5, rng.random()]), 2**62 + i) for i in range(size)]
        for g, size in sizes.items()
    }
    df = spark.createDataFrame(
        [(g, *key) for g in keys for key in keys[g]], "g int, value double, id bigint"
    )
    actual = keys_at_ranks(df, "g", ["value", "id"], ranks, sizes, sortable_rows)
    assert actual == {g: sorted(keys[g])[rank - 1] for g, rank in ranks.items()}


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"),
        ["g"],
        [F.desc("id")],
        2,
        "rank",
    )
    assert "Partial" in explain_plan(top_df)
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])


@pytest.mark.parametrize(
    ("output", "report"),
    [
        ([(1, 1), (2, 1), (3, 5)], (3, 0, 0, True, True)),
        ([(1, 1), (2, 5), (3, 1)], (3, 0, 1, True, False)),
        ([(1, 1), (1, 1), (4, 5)], (3, 2, 0, True, False)),
        ([(1, 1), (2, 5), (3, 5)], (3, 0, 0, False, False)),
        ([(1, 1), (2, 5), (None, 1)], (3, 1, 0, True, False)),
    ],
)
def test_verify_sort_detects_invalid_output(spark, output, report):
    source_df = spark.createDataFrame([(5,), (None,), (1,), (1,)], "key int")
    assert_same_rows(
        verify_sort(
            source_df, spark.createDataFrame(output, "position bigint, key int"), "key"
        ),
        [report],
    )


@pytest.mark.parametrize(
    ("stored", "changed"),
    [
        ("timestamp_micros(1000001), 0", "timestamp_micros(1000999), 0"),
        ("map(1, timestamp_micros(1)), 0", "map(1, timestamp_micros(2)), 0"),
        ("int(NULL), 7", "7, int(NULL)"),
        ("array(NULL, 7), 0", "array(7, NULL), 0"),
    ],
)
def test_verify_sort_detects_subtle_value_changes(spark, stored, changed):
    source, output = (
        spark.sql(f"SELECT 1L, 1, {row}").toDF("position", "key", "a", "b")
        for row in (stored, changed)
    )
    assert [
        verify_sort(source.drop("position"), df, "key").first().is_sound
        for df in (source, output)
    ] == [1, 0]
