"""Fixity audit of WARC replicas using Merkle trees.

The leaves of a file's tree are its records and any corrupt byte ranges between them. Each internal node covers a fixed
offset range, so the trees of all replicas stay aligned even when one has lost data. Matching roots verify a whole
file; when roots differ, only the mismatched branches are traversed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.llm.documents import lower_hex, sha256
from fragmentkit.llm.staging import stage
from fragmentkit.llm.warc import hash_spans
from fragmentkit.operators.joins import balanced_join

# The lowest internal nodes cover 2**16 bytes, and each node above them has up to 2**5 children.
RANGE_BITS = 16
FAN_OUT_BITS = 5


@dataclass(frozen=True)
class MerkleForest:
    """One DataFrame per tree level, leaves first: `replica`, `file`, `node`, `parent`, `hash`, `length`, `records`."""

    replicas: int
    levels: list[DataFrame]

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1]


def build_merkle_forest(spark: SparkSession, replicas: Sequence[str]) -> MerkleForest:
    """Build a Merkle tree for each file in each replica. A root hash depends only on the file's contents."""
    if not replicas:
        raise ValueError("name at least one replica")
    leaf_hash = sha256(
        F.concat(F.format_string("leaf %d ", "offset").cast("binary"), "digest")
    )
    columns = {
        "node": F.col("offset"),
        "parent": F.shiftright("offset", RANGE_BITS),
        "hash": leaf_hash,
    }
    columns |= {
        "records": F.col("is_record").cast("bigint"),
        "is_sound": F.col("is_record"),
    }
    levels = [
        stage(
            hash_spans(spark, replicas)
            .withColumns(columns)
            .drop("digest", "offset", "is_record")
        )
    ]

    # A node with a single child reuses that child's hash, so root hashes do not depend on the height of the forest.
    concat_sql = (
        "aggregate(children.hash, binary('node '), (all, child) -> concat(all, child))"
    )
    node_hash = F.when(F.size("children") == 1, F.col("children")[0]["hash"]).otherwise(
        sha256(F.expr(concat_sql))
    )
    max_parent = levels[0].select(F.max("parent")).first()[0] or 0
    for _ in range(0, max_parent.bit_length() + FAN_OUT_BITS, FAN_OUT_BITS):
        nodes = (
            levels[-1]
            .groupBy("replica", "file", F.col("parent").alias("node"))
            .agg(
                F.sort_array(F.collect_list(F.struct("node", "hash"))).alias(
                    "children"
                ),
                F.sum("length").alias("length"),
                F.sum("records").alias("records"),
                F.bool_and("is_sound").alias("is_sound"),
            )
        )
        nodes = nodes.withColumns(
            {"hash": node_hash, "parent": F.shiftright("node", FAN_OUT_BITS)}
        )
        levels.append(stage(nodes.drop("children")))
    return MerkleForest(len(replicas), levels)


def find_mismatched_nodes(forest: MerkleForest) -> list[DataFrame]:
    """Return the nodes that differ across replicas or are corrupt in all, with their `copies`, by level from roots."""
    mismatches = []
    for level in reversed(forest.levels):
        if mismatches:
            level = level.join(
                mismatches[-1].selectExpr("file", "node AS parent"),
                ["file", "parent"],
                "semi",
            )
        copy_struct = F.struct(*level.drop("file", "node", "parent").columns)
        nodes = level.groupBy("file", "node").agg(
            F.sort_array(F.collect_list(copy_struct)).alias("copies")
        )
        match_sql = f"size(copies) = {forest.replicas} AND forall(copies, c -> c.is_sound AND c.hash = copies[0].hash)"
        mismatches.append(stage(nodes.filter(f"NOT ({match_sql})")))
    return mismatches


def audit_replicas(spark: SparkSession, replicas: Sequence[str]) -> DataFrame:
    """Compare directories that should contain identical WARC files, and locate integrity errors in each.

    Each row has the `replica` index, the `file`, its `root` hash, a `verdict`, the byte range (`offset`, `length`),
    the expected `record_id` and `url`, and the replica to `repair_from`, if any. The verdicts are:

    - `intact`: the file has no errors and is reported as a single row.
    - `unreadable`: the bytes are not a valid record, even if they match across all replicas.
    - `missing`: no span starts where another replica has a valid record. An absent or empty file lacks every record.
    - `altered`: a valid record differs from the version that most replicas have.
    - `disputed`: valid records differ, with no majority.

    Records are identified by offset, so duplicate and empty records remain distinct, and inserted or deleted bytes
    shift all subsequent records. Empty directories produce no rows.
    """
    forest = build_merkle_forest(spark, replicas)
    leaves = find_mismatched_nodes(forest)[-1].withColumn(
        "sound", F.expr("filter(copies, c -> c.is_sound)")
    )
    votes_sql = "size(filter(sound, other -> other.hash = c.hash))"
    leaves = leaves.withColumn(
        "most_votes", F.expr(f"array_max(transform(sound, c -> {votes_sql}))")
    )
    leaves = leaves.withColumn(
        "leading", F.expr(f"filter(sound, c -> {votes_sql} = most_votes)")
    )
    per_replica = leaves.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(forest.replicas - 1))).alias("replica"),
    ).withColumns(
        {
            "own": F.expr("get(filter(copies, c -> c.replica = replica), 0)"),
            "best": F.expr("get(leading, 0)"),
            "is_tied": F.expr("size(leading) > most_votes"),
        }
    )
    verdict_sql = """CASE WHEN own IS NULL THEN if(best IS NULL, NULL, 'missing') WHEN NOT own.is_sound THEN 'unreadable'
        WHEN is_tied THEN 'disputed' WHEN own.hash != best.hash THEN 'altered' END AS verdict"""
    findings = per_replica.selectExpr(
        "replica",
        "file",
        verdict_sql,
        "node AS offset",
        "coalesce(own.length, best.length) AS span",
        "best.record_id",
        "best.url",
        "if(is_tied, NULL, best.replica) AS repair_from",
    )
    findings = stage(findings.filter("verdict IS NOT NULL"))
    join_keys = ["replica", "file"]
    roots = forest.roots.select(
        *join_keys, lower_hex(F.col("hash")).alias("root"), "length"
    )
    intact = roots.join(findings.select(*join_keys).distinct(), join_keys, "anti")
    return (
        balanced_join(findings, roots, join_keys, "left")
        .unionByName(intact, allowMissingColumns=True)
        .selectExpr(
            *join_keys,
            "root",
            "coalesce(verdict, 'intact') AS verdict",
            "coalesce(offset, 0) AS offset",
            "coalesce(span, length) AS length",
            "record_id",
            "url",
            "repair_from",
        )
    )
