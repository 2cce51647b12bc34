"""Tests that spatial query plans for dense areas exactly match a brute-force pairwise comparison."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fragmentkit.jobs.tables import partition_by_location, read_nearby_fragments
from fragmentkit.operators.search import with_distance
from fragmentkit.operators.spatial.clusters import districts, duplicate_groups
from fragmentkit.operators.spatial.competitors import nearby_competitors
from fragmentkit.operators.spatial.fragments import balanced_spatial_fragments
from fragmentkit.queries import places
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def crowds(tmp_path_factory):
    """Write dense business clusters, many about 0.1 miles apart, in a town, on the antimeridian and at a pole."""
    rng, rows = random.Random(6), []
    for latitude, longitude, lon_spread in (
        (40, 50, 0.008),
        (-20, 180, 0.007),
        (89.993, 0, 180),
    ):
        for _ in range(40):
            center = latitude + rng.uniform(-0.006, 0.006), longitude + rng.uniform(
                -lon_spread, lon_spread
            )
            for _ in range(rng.choice([1, 2, 9, 30])):
                jitter = rng.choice([0, 0.0002, 0.0002])
                rows.append(
                    {
                        "name": rng.choice(["Chain", "Chain", "Other"]),
                        "city": "Town",
                        "categories": rng.sample(
                            ["A", "B", "C", "D"], rng.randint(0, 2)
                        ),
                        "latitude": str(center[0] + rng.gauss(0, jitter)),
                        "longitude": str(
                            (center[1] + rng.gauss(0, jitter * lon_spread * 100) + 180)
                            % 360
                            - 180
                        ),
                    }
                )
    data_dir = tmp_path_factory.mktemp("crowds")
    table = pa.Table.from_pylist(rows).append_column(
        "business_id", [rng.sample(range(10**6), len(rows))]
    )
    pq.write_table(table, data_dir / "businesses.parquet")
    return data_dir


@pytest.mark.parametrize(
    ("job", "limit", "sql"),
    [
        (nearby_competitors, {"crowded_sites": 100}, places.NEARBY_COMPETITORS_SQL),
        (duplicate_groups, {"crowded_sites": 2}, places.DUPLICATE_BUSINESS_GROUPS_SQL),
        (districts, {"crowded_sites": 2}, places.BUSINESS_DISTRICTS_SQL),
    ],
    ids=["competitors", "duplicates", "districts"],
)
def test_dense_area_plan_matches_reference_sql(spark, crowds, job, limit, sql):
    assert_matches_sql(
        job(spark.read.parquet(f"{crowds}/businesses.parquet"), **limit), sql, crowds
    )


def test_medians_are_exact_for_fragments_above_sort_threshold(spark, crowds):
    routed_df = balanced_spatial_fragments(
        spark.read.parquet(f"{crowds}/businesses.parquet"), sortable_rows=300
    )
    assert_matches_sql(
        routed_df.select("business_id", "fragment"),
        places.BALANCED_SPATIAL_FRAGMENTS_SQL,
        crowds,
    )


def test_duplicate_listings_do_not_cause_join_explosion(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "id AS business_id",
        "'Chain' AS name",
        "array('A') AS categories",
        "'0' AS latitude",
        "'0' AS longitude",
    )
    competitors_df = (
        nearby_competitors(duplicates_df)
        .groupBy("competitor_count", "nearest_id")
        .count()
    )
    assert sorted(competitors_df.collect()) == [(199_999, 0, 199_999), (199_999, 1, 1)]
    assert duplicate_groups(duplicates_df).drop("business_id").distinct().collect() == [
        (0, 200_000)
    ]


def test_radius_search_prunes_fragments_without_missing_matches(
    spark, warehouse, crowds
):
    warehouse.replace("shops", spark.read.parquet(f"{crowds}/businesses.parquet"))
    all_df = partition_by_location(warehouse, "shops", "by_place", splits=4)
    for point, miles in (
        ((40, 50), 0.3),
        ((-20, -179.999), 0.3),
        ((90, 77), 0.5),
        ((0, 0), math.inf),
    ):
        nearby_df = read_nearby_fragments(warehouse, "by_place", point, miles)
        counts = [
            with_distance(df, point).filter(F.col("distance_miles") <= miles).count()
            for df in (nearby_df, all_df)
        ]
        assert counts[0] == counts[1] > 0
        assert math.isinf(miles) or nearby_df.count() < 0.6 * all_df.count()
