"""Queries on `tagged_lines`, which mixes people (R), payments (S) and statuses (T) that share a join key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.jobs.mixed_join import join_mixed_text
from fragmentkit.operators.tagged_joins import (
    join_relations,
    join_totals,
    unmatched_lines,
)
from fragmentkit.plans.scratch import materialize
from fragmentkit.queries.inputs import (
    RECORD_COLUMNS,
    create_warehouse,
    read_tagged_records,
)
from fragmentkit.queries.sql_parts import TAGGED_PAIRS, TAGGED_RECORDS
from fragmentkit.sources import tagged
from fragmentkit.sources.archives import unpack_lines
from fragmentkit.sources.text import write_lines

# Field indexes of the town in R lines and the amount in S lines, and the pattern for a valid amount.
TOWN_FIELD, AMOUNT_FIELD = 4, 2
AMOUNT_PATTERN = r"\A-?\d{1,12}\z"

LOAD_TAGGED_RECORDS_SQL = f"SELECT * FROM {TAGGED_RECORDS}"


def load_tagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines that have a numeric join key, store them by relation and return the records."""
    warehouse = create_warehouse(spark, data_dir)
    tagged.load_tagged_records(
        warehouse, "tagged_records", warehouse.read("tagged_lines")
    )
    return warehouse.read("tagged_records").select(*RECORD_COLUMNS)


TAGGED_EQUIJOIN_SQL = (
    f"SELECT r.join_key, r.line || ', ' || s.line AS line FROM {TAGGED_PAIRS}"
)


def tagged_equijoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equi-join the R and S lines, write the result as text and read it back."""
    warehouse = create_warehouse(spark, data_dir)
    output = join_mixed_text(
        warehouse,
        unpack_lines(warehouse.read("tagged_lines")),
        f"{warehouse.path}/joined",
    )
    return tagged.parse_tagged_lines(output.lines(spark)).select("join_key", "line")


TAGGED_THREE_WAY_JOIN_SQL = f"""
SELECT r.join_key, concat_ws(', ', r.line, s.line, t.line) AS line
FROM {TAGGED_PAIRS} JOIN {TAGGED_RECORDS} t ON t.join_key = r.join_key AND t.tag = 'T'"""


def tagged_three_way_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equi-join the R, S and T lines, write the result as text and return it."""
    warehouse = create_warehouse(spark, data_dir)
    joined = materialize(
        join_relations(read_tagged_records(spark, data_dir), ("R", "S", "T"))
    )
    write_lines(joined, f"{warehouse.path}/joined")
    return joined


TAGGED_UNMATCHED_LINES_SQL = f"""
SELECT * FROM {TAGGED_RECORDS} WHERE tag IN ('R', 'S') QUALIFY count(DISTINCT tag) OVER (PARTITION BY join_key) = 1"""


def tagged_unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the R and S lines whose join key has no match in the other relation."""
    return unmatched_lines(read_tagged_records(spark, data_dir))


TAGGED_JOIN_TOTALS_SQL = f"""
SELECT town, count(*) AS pair_count, count(DISTINCT join_key) AS key_count,
       sum(if(regexp_full_match(amount, '-?[0-9]{{1,12}}'), try_cast(amount AS BIGINT), 0))::BIGINT AS total_amount
FROM (SELECT r.join_key, split_part(r.line, ', ', 5) AS town, split_part(s.line, ', ', 3) AS amount FROM {TAGGED_PAIRS})
GROUP BY town"""


def tagged_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts in the S lines, grouped by the town of the matching R lines."""
    amount = tagged.field(AMOUNT_FIELD)
    parsed_amount = F.when(amount.rlike(AMOUNT_PATTERN), amount.try_cast("bigint"))
    totals = join_totals(
        read_tagged_records(spark, data_dir), tagged.field(TOWN_FIELD), parsed_amount
    )
    return totals.withColumnRenamed("group", "town")
