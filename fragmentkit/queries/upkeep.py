"""Maintenance queries for existing layouts: inserts, deletes, verification and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.jobs.fragmenting import (
    apply_inserts,
    delete_unlisted_movies,
    write_reports,
)
from fragmentkit.layouts import compaction
from fragmentkit.layouts.audit import verify_rotation
from fragmentkit.layouts.scheme import FRAGMENT
from fragmentkit.queries.fragments import (
    RANGE_PARTITION_SQL,
    RATING_POINT,
    RATING_RANGE,
    ROUND_ROBIN_PARTITION_SQL,
)
from fragmentkit.queries.inputs import (
    create_warehouse,
    read_table,
    store_in_both_layouts,
)
from fragmentkit.queries.sql_parts import DISTINCT_INSERTS, RANGE_FRAGMENT_5_EXPR
from fragmentkit.sources.ratings import RATING_COLUMNS
from fragmentkit.sources.warehouse import Warehouse

INSERT_AND_QUERY_JOB_SQL = f"""
WITH dealt AS (
    SELECT *, (row_number() OVER (ORDER BY insert_id NULLS FIRST, load_seq) - 1) % 5 AS turn
    FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM {DISTINCT_INSERTS}))
SELECT if(rating = 4.5, 'point', 'range') AS report,
       unnest(['RangeRatingsPart' || {RANGE_FRAGMENT_5_EXPR}, 'RoundRobinRatingsPart' || turn]) AS fragment_name,
       insert_id, userid, movieid, rating
FROM dealt WHERE rating BETWEEN 1.5 AND 3.5 OR rating = 4.5"""


def insert_and_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the inserts to both layouts in two separate runs, then return the range and point query results."""
    warehouse = create_warehouse(spark, data_dir)
    store_in_both_layouts(warehouse)
    inserts = warehouse.read("rating_inserts")
    in_first_batch = F.col("insert_id") <= F.lit(
        inserts.agg(F.percentile_approx("insert_id", 0.5)).first()[0]
    )
    for batch in (inserts.filter(in_first_batch), inserts.filter(~in_first_batch)):
        apply_inserts(Warehouse(spark, warehouse.path), batch)
    range_matches, point_matches = (
        matches.select(
            F.lit(name).alias("report"), "fragment_name", "insert_id", *RATING_COLUMNS
        )
        for name, matches in write_reports(
            Warehouse(spark, warehouse.path), RATING_RANGE, RATING_POINT
        ).items()
    )
    return range_matches.union(point_matches)


DELETE_RATINGS_SQL = f"""
SELECT scheme, load_seq, fragment, userid, movieid, rating
FROM (SELECT 'range' AS scheme, * FROM ({RANGE_PARTITION_SQL})
      UNION ALL SELECT 'round_robin', * FROM ({ROUND_ROBIN_PARTITION_SQL}))
WHERE movieid IS NULL OR movieid IN (SELECT movieid1 FROM movies)"""


def delete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete ratings of movies missing from the movies table and return the remaining rows of both layouts."""
    warehouse = create_warehouse(spark, data_dir)
    layouts = store_in_both_layouts(warehouse)
    delete_unlisted_movies(warehouse, warehouse.read("movies"))
    range_df, round_robin_df = (
        layout.rows().select(
            F.lit(layout.scheme_name).alias("scheme"),
            "load_seq",
            FRAGMENT,
            *RATING_COLUMNS,
        )
        for layout in layouts
    )
    return range_df.union(round_robin_df)


VERIFY_ROUND_ROBIN_SQL = f"""
WITH source AS (
    SELECT userid, movieid, rating FROM ratings UNION ALL SELECT userid, movieid, rating FROM {DISTINCT_INSERTS}),
layout AS (SELECT userid, movieid, rating FROM round_robin_rows),
sizes AS (
    SELECT fragment, sum(size)::BIGINT AS row_count,
           if(fragment BETWEEN 0 AND 4, ((SELECT count(*) FROM source) + 4 - fragment) // 5, 0) AS due_rows
    FROM (SELECT fragment, 1 AS size FROM round_robin_rows UNION ALL SELECT i::INT, 0 FROM range(5) expected(i))
    GROUP BY fragment)
SELECT *, row_count = due_rows AS fits_rotation,
       (SELECT count(*) FROM (FROM source EXCEPT ALL FROM layout)) AS missing_rows,
       (SELECT count(*) FROM (FROM layout EXCEPT ALL FROM source)) AS extra_rows,
       NOT EXISTS (FROM sizes WHERE row_count != due_rows)
       AND NOT EXISTS (FROM source EXCEPT ALL FROM layout) AS is_sound
FROM sizes"""


def verify_round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the round-robin layout has exactly the ratings and inserts, in five fragments of expected size."""
    inserts = read_table(spark, data_dir, "rating_inserts").select(
        "insert_id", *RATING_COLUMNS
    )
    deduplicated_inserts = inserts.dropDuplicates(["insert_id"]).drop("insert_id")
    source = (
        read_table(spark, data_dir, "ratings")
        .select(*RATING_COLUMNS)
        .union(deduplicated_inserts)
    )
    return verify_rotation(source, read_table(spark, data_dir, "round_robin_rows"), 5)


def compact_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the round-robin layout's small files into 100,000-row files and return each row with its file number."""
    warehouse = create_warehouse(spark, data_dir)
    uncompacted = compaction.repartition_one_per_key(
        warehouse.read("round_robin_rows"), ["batch_id", FRAGMENT]
    )
    warehouse.replace("layout", uncompacted, FRAGMENT)
    compaction.compact_fragments(warehouse, "layout")
    return compaction.with_file_numbers(warehouse, "layout").select(
        FRAGMENT, "file_no", "batch_id", *RATING_COLUMNS
    )
