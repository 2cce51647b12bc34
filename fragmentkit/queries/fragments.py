"""Queries on the ratings, partitioned into five range fragments and five round-robin fragments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.jobs.fragmenting import (
    RANGE_REPORT,
    Layouts,
    fragment_and_insert,
    fragment_and_query,
)
from fragmentkit.layouts import lookup
from fragmentkit.layouts.range_layout import get_latest_rows
from fragmentkit.layouts.round_robin import RoundRobinState
from fragmentkit.layouts.scheme import FIVE_STAR_SCHEME, FRAGMENT, RangeScheme
from fragmentkit.layouts.workload import compute_query_stats, tune_edges
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.queries.inputs import (
    union_reports,
    create_warehouse,
    read_table,
    store_in_both_layouts,
)
from fragmentkit.queries.sql_parts import (
    DISTINCT_INSERTS,
    RANGE_FRAGMENT_5_EXPR,
    VALID_RATING_LINES,
    VALID_RATING,
    VALID_RATINGS,
)
from fragmentkit.sources.archives import unpack_lines
from fragmentkit.sources.ratings import RATING_COLUMNS
from fragmentkit.sources.text import write_lines

# Fixed query parameters: the range query's bounds and the point query's value.
RATING_RANGE = (1.5, 3.5)
RATING_POINT = 4.5

FRAGMENT_AND_INSERT_JOB_SQL = f"""
WITH arrivals AS (
    SELECT 0 AS step, line_no AS turn, userid, movieid, rating FROM {VALID_RATING_LINES}
    UNION ALL SELECT 1, insert_id, userid, movieid, rating FROM {DISTINCT_INSERTS})
SELECT 'range' AS scheme, {RANGE_FRAGMENT_5_EXPR} AS fragment, userid, movieid, rating FROM arrivals WHERE {VALID_RATING}
UNION ALL
SELECT 'round_robin', ((row_number() OVER (ORDER BY step, turn) - 1) % 5)::INT, userid, movieid, rating FROM arrivals"""


def fragment_and_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files, apply the inserts and return all rows of both layouts."""
    warehouse = create_warehouse(spark, data_dir)
    input_path = unpack_lines(warehouse.read("rating_lines"), order_by="line_no")
    range_df, round_robin_df = (
        layout.rows().select(
            F.lit(layout.scheme_name).alias("scheme"), FRAGMENT, *RATING_COLUMNS
        )
        for layout in fragment_and_insert(
            warehouse, input_path, warehouse.read("rating_inserts")
        )
    )
    return range_df.union(round_robin_df)


FRAGMENT_QUERY_JOB_SQL = f"""
WITH dealt AS (SELECT *, (row_number() OVER (ORDER BY line_no) - 1) % 5 AS turn FROM {VALID_RATING_LINES}),
named AS (
    SELECT *, unnest(['RangeRatingsPart' || {RANGE_FRAGMENT_5_EXPR}, 'RoundRobinRatingsPart' || turn]) AS name
    FROM dealt WHERE rating BETWEEN 1.5 AND 3.5 OR rating = 4.5)
SELECT if(rating = 4.5, 'point', 'range') AS report, concat_ws(',', name, userid, movieid, rating) AS line FROM named"""


def fragment_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files, write the range and point reports using only the fragments, and return their lines."""
    warehouse = create_warehouse(spark, data_dir)
    input_path = unpack_lines(warehouse.read("rating_lines"), order_by="line_no")
    reports = fragment_and_query(warehouse, input_path, RATING_RANGE, RATING_POINT)
    return union_reports(
        {name: report.lines(spark) for name, report in reports.items()}
    )


RANGE_PARTITION_SQL = (
    f"SELECT load_seq, userid, movieid, rating, fragment FROM {VALID_RATINGS}"
)


def range_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the ratings into five equal-width fragments over [0, 5] and return the stored rows."""
    warehouse = create_warehouse(spark, data_dir)
    layout = Layouts.of(warehouse).by_range
    layout.create(warehouse.read("ratings").select("load_seq", *RATING_COLUMNS))
    return layout.rows()


ROUND_ROBIN_PARTITION_SQL = """
SELECT load_seq, userid, movieid, rating, ((row_number() OVER (ORDER BY load_seq) - 1) % 5)::INT AS fragment
FROM ratings"""


def round_robin_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the ratings into five round-robin fragments in load order and return the stored rows."""
    warehouse = create_warehouse(spark, data_dir)
    layout = Layouts.of(warehouse).round_robin
    layout.create(
        warehouse.read("ratings").select("load_seq", *RATING_COLUMNS), "load_seq"
    )
    return layout.rows()


ROUND_ROBIN_INSERT_SQL = f"""
SELECT insert_id, userid, movieid, rating,
       (((SELECT count(*) FROM ratings) + row_number() OVER (ORDER BY insert_id) - 1) % 5)::INT AS fragment
FROM {DISTINCT_INSERTS}"""


def round_robin_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new ratings starting at the round-robin layout's next fragment and return the inserted rows."""
    warehouse = create_warehouse(spark, data_dir)
    layout = Layouts.of(warehouse).round_robin
    columns = ["insert_id", *RATING_COLUMNS]
    layout.create(
        warehouse.read("ratings").select("load_seq", *RATING_COLUMNS), "load_seq"
    )
    layout.insert(warehouse.read("rating_inserts").select(*columns), "insert_id")
    return layout.rows().filter("insert_id IS NOT NULL").select(*columns, FRAGMENT)


RANGE_QUERY_SQL = f"""
SELECT * FROM (
    SELECT 'RangeRatingsPart' || fragment AS fragment_name, userid, movieid, rating FROM {VALID_RATINGS}
    UNION ALL SELECT 'RoundRobinRatingsPart' || fragment, userid, movieid, rating FROM ({ROUND_ROBIN_PARTITION_SQL}))
WHERE rating BETWEEN 1.5 AND 3.5"""


def range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings from 1.5 to 3.5 in both layouts with their fragment names and write them to a report."""
    warehouse = create_warehouse(spark, data_dir)
    matches = lookup.range_query(store_in_both_layouts(warehouse), *RATING_RANGE).drop(
        "load_seq"
    )
    write_lines(lookup.format_report_lines(matches), f"{warehouse.path}/{RANGE_REPORT}")
    return matches


RANGE_LAYOUT_SQL = f"""
SELECT i::INT AS fragment, i::DOUBLE AS min_rating, (i + 1)::DOUBLE AS max_rating,
       count(rating) AS row_count, min(rating) AS observed_min, max(rating) AS observed_max
FROM range(5) declared(i) LEFT JOIN {VALID_RATINGS} v ON v.fragment = i GROUP BY i"""


def range_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each range fragment's metadata: declared bounds, row count and observed bounds."""
    warehouse = create_warehouse(spark, data_dir)
    metadata = FIVE_STAR_SCHEME.describe(
        FIVE_STAR_SCHEME.route(warehouse.read("ratings"))
    )
    column_renames = {"lower_edge": "min_rating", "upper_edge": "max_rating"}
    warehouse.replace("range_layout", metadata.withColumnsRenamed(column_renames))
    return warehouse.read("range_layout")


ROUND_ROBIN_LAYOUT_SQL = f"""
SELECT 5 AS fragment_count, row_count, (row_count % 5)::INT AS next_insert
FROM (SELECT (SELECT count(*) FROM ratings) + (SELECT count(*) FROM {DISTINCT_INSERTS}) AS row_count)"""


def round_robin_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return one row with the round-robin state after all ratings and deduplicated inserts."""
    warehouse = create_warehouse(spark, data_dir)
    insert_ids = warehouse.read("rating_inserts").select("insert_id").distinct()
    row_count = sum(
        run_concurrently(spark, warehouse.read("ratings").count, insert_ids.count)
    )
    warehouse.replace(
        "round_robin_layout", RoundRobinState(5, row_count).describe(spark)
    )
    return warehouse.read("round_robin_layout")


UPSERT_RATINGS_SQL = f"""
SELECT userid, movieid, rating, {RANGE_FRAGMENT_5_EXPR} AS fragment, origin
FROM (SELECT userid, movieid, rating, rated_at, load_seq AS arrival, 'stored' AS origin FROM ratings
      UNION ALL SELECT userid, movieid, rating, rated_at, insert_id, 'insert' FROM rating_inserts)
WHERE userid IS NOT NULL AND movieid IS NOT NULL AND {VALID_RATING}
QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY rated_at DESC NULLS LAST, origin, arrival DESC) = 1"""


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new ratings into the range layout and return the latest rating for each user and movie.

    The row with the latest `rated_at` is kept. Ties prefer inserts over existing rows, then the later arrival.
    """
    warehouse = create_warehouse(spark, data_dir)
    keys = ["userid", "movieid"]
    version_columns = ["rated_at", "is_insert", "arrival"]
    common_columns = [*RATING_COLUMNS, "rated_at"]
    existing = warehouse.read("ratings").selectExpr(
        *common_columns, "false AS is_insert", "load_seq AS arrival"
    )
    inserts = warehouse.read("rating_inserts").selectExpr(
        *common_columns, "true AS is_insert", "insert_id AS arrival"
    )
    layout = Layouts.of(warehouse).by_range
    layout.create(
        get_latest_rows(
            existing.dropna(subset=keys).filter(FIVE_STAR_SCHEME.covers()),
            keys,
            version_columns,
        )
    )
    layout.upsert(inserts.dropna(subset=keys), keys, version_columns)
    return layout.rows().selectExpr(
        *RATING_COLUMNS, FRAGMENT, "if(is_insert, 'insert', 'stored') AS origin"
    )


BATCH_RATING_QUERIES_SQL = f"""
SELECT query_id, coalesce(sum(copies), 0)::BIGINT AS matching_rows, count(DISTINCT fragment)::INT AS fragments_hit,
       sum(rating * copies) / sum(copies) AS mean_rating
FROM rating_queries LEFT JOIN (SELECT rating, fragment, count(*) AS copies FROM {VALID_RATINGS} GROUP BY ALL)
     ON rating BETWEEN min_rating AND max_rating AND NOT isnan(max_rating)
GROUP BY query_id"""


def batch_rating_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching row count, fragment count and mean rating for each logged range or point query."""
    return compute_query_stats(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "rating_queries"),
    )


TUNE_RANGE_EDGES_SQL = f"""
WITH histogram AS (SELECT rating, count(*) AS copies FROM {VALID_RATINGS} GROUP BY rating),
spans AS (
    SELECT i, j,
           (SELECT coalesce(sum(copies), 0) FROM histogram WHERE rating <= j / 10 AND (rating > i / 10 OR i = 0)) AS n,
           (SELECT count(*) FROM rating_queries WHERE min_rating <= max_rating AND NOT isnan(max_rating)
            AND min_rating <= j / 10 AND (max_rating > i / 10 OR (i = 0 AND max_rating = 0))) AS q
    FROM range(51) lows(i) JOIN range(51) highs(j) ON i < j),
best AS (
    SELECT [0, a.j, b.j, c.j, d.j, 50] AS cuts
    FROM spans a JOIN spans b ON b.i = a.j JOIN spans c ON c.i = b.j JOIN spans d ON d.i = c.j JOIN spans e ON e.i = d.j
    WHERE a.i = 0 AND e.j = 50 ORDER BY a.n * a.q + b.n * b.q + c.n * c.q + d.n * d.q + e.n * e.q, cuts LIMIT 1)
SELECT fragment::INT AS fragment, i / 10 AS lower_edge, j / 10 AS upper_edge, n::BIGINT AS row_count, q AS query_count
FROM (SELECT unnest(range(5)) AS fragment, unnest(cuts[1:5]) AS i, unnest(cuts[2:6]) AS j FROM best)
JOIN spans USING (i, j)"""


def tune_range_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five fragment ranges, in steps of 0.1, that minimize the rows scanned by the logged queries."""
    return tune_edges(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "rating_queries"),
    )


TUNED_RANGE_PARTITION_SQL = f"""
SELECT load_seq, userid, movieid, rating, fragment
FROM ratings JOIN ({TUNE_RANGE_EDGES_SQL}) ON rating <= upper_edge AND (rating > lower_edge OR fragment = 0)
WHERE {VALID_RATING}"""


def tuned_range_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the ratings into the five fragments chosen by `tune_range_edges` and return the stored rows."""
    warehouse = create_warehouse(spark, data_dir)
    layout = Layouts.of(warehouse).by_range
    scheme = RangeScheme.from_bounds(tune_range_edges(spark, data_dir).collect())
    layout.create(warehouse.read("ratings").select("load_seq", *RATING_COLUMNS), scheme)
    return layout.rows()
