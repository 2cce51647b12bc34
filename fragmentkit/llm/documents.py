"""Shared column expressions and joins, so all operators handle nulls, duplicates and invalid text consistently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragmentkit.llm.staging import stage
from fragmentkit.operators.joins import balanced_join
from fragmentkit.plans.sizing import shuffle_partitions

LARGEST_ID = 2**63 - 1
DOCUMENT_KEY_TYPE = "struct<id: bigint, content: bigint>"
# Hot key threshold: above this row count, a key is salted instead of having its rows numbered in a single task.
CROWD_ROWS = 100_000


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def raw_text() -> Column:
    """Return `text` with its bytes unchanged, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_text() -> Column:
    """Return `raw_text` with invalid UTF-8 replaced, for operators that work on characters."""
    return F.make_valid_utf8(raw_text()).alias("text")


def sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def lower_hex(value: Column) -> Column:
    """Encode as lowercase hex without `lower`, whose first use takes seconds per executor to build Unicode tables."""
    return F.translate(F.hex(value), "ABCDEF", "abcdef")


def document_key() -> Column:
    """Build a non-null composite key from a row's id and text. It sorts by id, with null ids last."""
    content_hash = F.xxhash64(doc_id(), raw_text()).alias("content")
    return F.struct(
        F.coalesce(doc_id(), F.lit(LARGEST_ID)).alias("id"), content_hash
    ).alias("document")


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each row in a `doc` struct and left join `results`, which must have at most one row per `document`."""
    return balanced_join(
        docs.select(F.struct("*").alias("doc"), document_key()),
        results,
        ["document"],
        "left",
    )


def select_survivors(
    members: DataFrame, group_cols: Sequence[str], priority: Column
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, marking exactly one row with the highest `priority` in each group."""
    members = stage(members.withColumn("member_no", F.monotonically_increasing_id()))
    survivor = F.max(
        F.struct(priority.alias("preference"), "member_no", "doc_id")
    ).alias("keeper")
    groups = (
        members.groupBy(*group_cols)
        .agg(survivor, F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    columns = {
        "keep_id": F.expr("if(keeper IS NULL, doc_id, keeper.doc_id)"),
        "group_size": F.expr("coalesce(group_size, 1)"),
        "kept": F.expr("keeper IS NULL OR keeper.member_no = member_no"),
    }
    return (
        balanced_join(members, stage(groups), group_cols, "left")
        .withColumns(columns)
        .drop("keeper", "member_no")
    )


def with_row_hash(df: DataFrame, key: Column, tie_break: Column) -> DataFrame:
    """Add `lot`, a uniformly distributed 64-bit hash derived from `key` that differs between rows sharing a key.

    The hashes are independent of partitioning, except for hot keys with more than `CROWD_ROWS` rows. To avoid skew,
    those rows are numbered per input partition instead of being shuffled to a single task.
    """
    hashed = df.withColumn("lot", F.xxhash64(key))
    hot_keys = hashed.groupBy("lot").count().filter(F.col("count") > CROWD_ROWS)
    # Any key beyond this limit has fewer rows than an average task, so it needs no salting.
    top_keys = (
        hot_keys.orderBy(F.desc("count"), "lot")
        .limit(shuffle_partitions(df.sparkSession))
        .collect()
    )
    salted = hashed.withColumn(
        "lane",
        F.when(
            F.col("lot").isin([row.lot for row in top_keys]), F.spark_partition_id()
        ),
    )
    row_number = F.row_number().over(
        Window.partitionBy("lot", "lane").orderBy(tie_break)
    )
    return salted.withColumn("lot", F.xxhash64("lot", "lane", row_number)).drop("lane")
