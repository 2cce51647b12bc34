"""Queries on the `fragment_rows` archive: two layouts of twelve fragments whose base table no longer exists.

The round-robin replica is trusted but skewed. The range replica has missing, duplicate and misplaced rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.jobs.fragmenting import POINT_REPORT, Layouts
from fragmentkit.layouts import audit, base, maintenance
from fragmentkit.layouts.lookup import format_report_lines, with_fragment_name
from fragmentkit.layouts.scheme import FIVE_STAR_SCHEME, FRAGMENT, RangeScheme
from fragmentkit.queries.fragments import RATING_POINT
from fragmentkit.queries.inputs import create_warehouse, read_table
from fragmentkit.queries.sql_parts import (
    DISTINCT_INSERTS,
    RANGE_FRAGMENT_5_EXPR,
    RANGE_FRAGMENT_12_EXPR,
    VALID_RATING,
)
from fragmentkit.sources.ratings import RATING_COLUMNS
from fragmentkit.sources.text import write_lines

ARCHIVE_RANGE_SCHEME = RangeScheme.equal_width(12)

FRAGMENT_COUNTS_SQL = """
SELECT scheme, fragment, declared IS NOT NULL AS declared, coalesce(row_count, 0) AS row_count
FROM (SELECT unnest(['range', 'round_robin']) AS scheme, i::INT AS fragment, true AS declared FROM range(12) t(i))
FULL JOIN (SELECT scheme, fragment, count(*) AS row_count FROM fragment_rows GROUP BY ALL) USING (scheme, fragment)"""


def fragment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every fragment, including empty and undeclared fragments."""
    declared_counts = {
        "range": ARCHIVE_RANGE_SCHEME.count,
        "round_robin": ARCHIVE_RANGE_SCHEME.count,
    }
    return audit.fragment_counts(
        read_table(spark, data_dir, "fragment_rows"), declared_counts
    )


POINT_QUERY_SQL = """
SELECT if(scheme = 'range', 'RangeRatingsPart', 'RoundRobinRatingsPart') || fragment AS fragment_name,
       userid, movieid, rating
FROM fragment_rows WHERE scheme IN ('range', 'round_robin') AND rating = 4.5"""


def point_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings of 4.5, including misplaced rows, with their fragment names and write them to a report."""
    warehouse = create_warehouse(spark, data_dir)
    archive = warehouse.read("fragment_rows").select(
        "scheme", FRAGMENT, *RATING_COLUMNS
    )
    matches = with_fragment_name(archive.filter(F.col("rating") == RATING_POINT))
    write_lines(format_report_lines(matches), f"{warehouse.path}/{POINT_REPORT}")
    return matches


RANGE_INSERT_SQL = f"""
SELECT fragment, NULL::BIGINT AS insert_id, userid, movieid, rating FROM fragment_rows WHERE scheme = 'range'
UNION ALL SELECT {RANGE_FRAGMENT_12_EXPR}, insert_id, userid, movieid, rating FROM {DISTINCT_INSERTS} WHERE {VALID_RATING}"""


def range_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new ratings into the range layout using its twelve-fragment scheme and return all its rows."""
    warehouse = create_warehouse(spark, data_dir)
    layout = Layouts.of(warehouse).by_range
    layout.adopt(
        _select_replica(warehouse.read("fragment_rows"), "range"), ARCHIVE_RANGE_SCHEME
    )
    layout.insert(
        warehouse.read("rating_inserts").select("insert_id", *RATING_COLUMNS),
        id_column="insert_id",
    )
    return layout.rows().select(FRAGMENT, "insert_id", *RATING_COLUMNS)


VERIFY_FRAGMENTATION_SQL = f"""
WITH source AS (SELECT userid, movieid, rating FROM fragment_rows WHERE scheme = 'round_robin' AND {VALID_RATING}),
stored AS (SELECT * FROM fragment_rows WHERE scheme = 'range'),
layout AS (SELECT userid, movieid, rating FROM stored)
SELECT *, missing_rows = 0 AS is_complete, extra_rows = 0 AS is_disjoint, missing_rows + extra_rows = 0 AS reconstructs
FROM (SELECT (SELECT count(*) FROM source) AS source_rows, (SELECT count(*) FROM layout) AS layout_rows,
             (SELECT count(*) FROM (FROM source EXCEPT ALL FROM layout)) AS missing_rows,
             (SELECT count(*) FROM (FROM layout EXCEPT ALL FROM source)) AS extra_rows,
             (SELECT count(*) FROM stored WHERE fragment NOT BETWEEN 0 AND 11) AS undeclared_rows,
             (SELECT count(*) FROM stored WHERE fragment BETWEEN 0 AND 11
              AND ({VALID_RATING} AND fragment = {RANGE_FRAGMENT_12_EXPR}) IS NOT TRUE) AS misplaced_rows)"""


def verify_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the range layout against the trusted replica for completeness, disjointness and row placement."""
    archive = read_table(spark, data_dir, "fragment_rows")
    source = _trusted_replica(archive).filter(ARCHIVE_RANGE_SCHEME.covers())
    return audit.verify_fragmentation(
        source,
        _select_replica(archive, "range"),
        ARCHIVE_RANGE_SCHEME.count,
        ARCHIVE_RANGE_SCHEME.fragment(),
    )


RECONSTRUCT_SQL = """
SELECT userid, movieid, rating FROM fragment_rows WHERE scheme = 'round_robin' AND fragment BETWEEN 0 AND 11"""


def reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the base table from the declared round-robin fragments, then store and return it."""
    warehouse = create_warehouse(spark, data_dir)
    replica = _select_replica(warehouse.read("fragment_rows"), "round_robin")
    warehouse.replace("ratings", base.reconstruct(replica, ARCHIVE_RANGE_SCHEME.count))
    return warehouse.read("ratings")


REPAIR_RANGE_LAYOUT_SQL = f"""
SELECT fragment, userid, movieid, rating, sum(change)::BIGINT AS copies_change
FROM (SELECT fragment, userid, movieid, rating, -1 AS change FROM fragment_rows WHERE scheme = 'range'
      UNION ALL SELECT {RANGE_FRAGMENT_12_EXPR}, userid, movieid, rating, 1 FROM fragment_rows
      WHERE scheme = 'round_robin' AND {VALID_RATING})
GROUP BY ALL HAVING sum(change) != 0"""


def repair_range_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the range layout with the trusted replica, store the repaired layout and return the changes."""
    warehouse = create_warehouse(spark, data_dir)
    archive = warehouse.read("fragment_rows")
    return maintenance.repair(
        _select_replica(archive, "range"),
        Layouts.of(warehouse).by_range,
        _trusted_replica(archive),
        ARCHIVE_RANGE_SCHEME,
    )


RESIZE_RANGE_LAYOUT_SQL = f"""
SELECT fragment AS old_fragment, if({VALID_RATING}, {RANGE_FRAGMENT_5_EXPR}, -1) AS new_fragment, count(*) AS row_count
FROM fragment_rows WHERE scheme = 'range' GROUP BY ALL"""


def resize_range_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the range layout from twelve fragments to five and return row counts by old and new fragment."""
    warehouse = create_warehouse(spark, data_dir)
    replica = _select_replica(warehouse.read("fragment_rows"), "range")
    return maintenance.resize(replica, Layouts.of(warehouse).by_range, FIVE_STAR_SCHEME)


def rebalance_round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the round-robin layout with minimal data movement and return each row's old and new fragment."""
    warehouse = create_warehouse(spark, data_dir)
    replica = _select_replica(warehouse.read("fragment_rows"), "round_robin")
    return maintenance.rebalance(
        replica, Layouts.of(warehouse).round_robin, ARCHIVE_RANGE_SCHEME.count
    )


def _select_replica(archive: DataFrame, scheme: str) -> DataFrame:
    return archive.filter(F.col("scheme") == scheme).select(FRAGMENT, *RATING_COLUMNS)


def _trusted_replica(archive: DataFrame) -> DataFrame:
    return _select_replica(archive, "round_robin").drop(FRAGMENT)
