"""Incremental exact deduplication of a corpus that arrives in batches.

Each batch is deduplicated independently and committed as an immutable snapshot: its distinct texts bucketed by
digest, plus binary fuse filters over those digests. Later batches probe the filters first. Only digests that pass
are joined to the snapshot's buckets, where the texts are compared byte for byte.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.llm.documents import doc_id, select_survivors, raw_text, sha256
from fragmentkit.llm.kernels.binary_fuse import FuseFilter
from fragmentkit.llm.staging import stage, stage_result
from fragmentkit.operators.joins import balanced_join
from fragmentkit.plans.scratch import new_scoped_path
from fragmentkit.plans.sizing import shuffle_partitions
from fragmentkit.sources.bucketed import (
    MAX_BUCKETS,
    bucket_id,
    read_bucketed,
    write_bucketed,
)
from fragmentkit.sources.locations import Location

# Approximate maximum number of digests per filter and per probe task.
FILTER_KEYS = 500_000
SEAL = "snapshot.json"
ENTRY_SCHEMA = "digest binary, texts array<string>, variants int, bucket int"
FILTER_SCHEMA = "share bigint, bits binary"

DigestFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class Snapshot:
    """An immutable, committed batch. Distinct texts sharing a digest are variants, numbered from 0 in byte order."""

    spark: SparkSession
    path: str
    buckets: int
    filters: int
    digests: int
    collisions: int

    @classmethod
    def seal(
        cls, batch: DataFrame, path: str, digest: DigestFunction = sha256
    ) -> "Snapshot":
        """Deduplicate the batch's texts and write a snapshot to `path`, which must be new."""
        spark = batch.sparkSession
        num_buckets = min(shuffle_partitions(batch.sparkSession), MAX_BUCKETS)
        grouped = batch.groupBy(digest(raw_text()).alias("digest"))
        entries = grouped.agg(F.sort_array(F.collect_set(raw_text())).alias("texts"))
        entries = entries.withColumns(
            {"variants": F.size("texts"), "bucket": bucket_id("digest", num_buckets)}
        )
        write_bucketed(entries, f"{path}/texts", "digest", num_buckets)

        stored = spark.read.schema(ENTRY_SCHEMA).parquet(f"{path}/texts")
        num_digests, num_collisions = stored.select(
            F.count("*"), F.count_if(F.col("variants") > 1)
        ).first()
        num_filters = max(math.ceil(num_digests / FILTER_KEYS), num_buckets)
        shards = _with_shard_keys(stored, num_filters).drop("digest").groupBy("share")
        shards.applyInArrow(_build_fuse_filter, FILTER_SCHEMA).write.parquet(
            f"{path}/filters"
        )
        metadata = {
            "buckets": num_buckets,
            "filters": num_filters,
            "digests": num_digests,
            "collisions": num_collisions,
        }
        Location(spark, path).publish_text(SEAL, json.dumps(metadata))
        return cls(spark, path, **metadata)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Snapshot":
        return cls(spark, path, **json.loads(Location(spark, path).read_text(SEAL)))

    def entries(self) -> DataFrame:
        return read_bucketed(
            self.spark, f"{self.path}/texts", ENTRY_SCHEMA, "digest", self.buckets
        )

    def screen(self, incoming: "Snapshot") -> DataFrame:
        """Return the digests of `incoming` that may be in this snapshot, without reading any text."""
        num_shards = self.filters * max(
            math.ceil(incoming.digests / (self.filters * FILTER_KEYS)), 1
        )
        filters = self.spark.read.schema(FILTER_SCHEMA).parquet(f"{self.path}/filters")
        replicas = filters.selectExpr(
            f"explode(sequence(share, {num_shards - 1}, {self.filters})) AS copy",
            "bits",
        )
        probe_keys = _with_shard_keys(incoming.entries(), num_shards).groupBy("share")
        return probe_keys.cogroup(replicas.groupBy("copy")).applyInArrow(
            _probe_fuse_filter, "digest binary"
        )

    def matches(self, incoming: "Snapshot") -> DataFrame:
        """Return `digest`, `variant` and the existing `known_variant` for each incoming text in this snapshot."""
        positives = stage(self.screen(incoming))
        bucket_ids = [
            bucket
            for (bucket,) in positives.select(bucket_id("digest", self.buckets))
            .distinct()
            .collect()
        ]
        existing = (
            self.entries()
            .filter(F.col("bucket").isin(bucket_ids))
            .join(positives, "digest", "semi")
        )
        candidates = incoming.entries().join(positives, "digest", "semi")
        joined = candidates.join(
            existing.selectExpr("digest", "texts AS known"), "digest"
        )
        exploded = joined.select(
            "digest", "known", F.posexplode("texts").alias("variant", "text")
        )
        variants = exploded.selectExpr(
            "digest", "variant", "int(array_position(known, text)) - 1 AS known_variant"
        )
        return variants.filter("known_variant >= 0")


def ingest_batch(
    batch: DataFrame,
    history: Sequence[Snapshot],
    path: str,
    digest: DigestFunction = sha256,
) -> tuple[Snapshot, DataFrame]:
    """Commit a batch to `path`, and return its snapshot and the batch in which each row's text was `first_seen`.

    `first_seen` is an index into `history`, or `len(history)` for a new text. Across all batches, two rows have equal
    texts if and only if they match on `digest`, `first_seen` and `variant`, even when digests collide.
    """
    current = Snapshot.seal(batch, path, digest)
    rows = batch.select(
        doc_id(),
        digest(raw_text()).alias("digest"),
        raw_text(),
        F.lit(0).alias("variant"),
    )
    if current.collisions:
        with_collisions = balanced_join(
            rows, current.entries().filter("variants > 1"), ["digest"], "left"
        )
        rows = with_collisions.withColumn(
            "variant", F.expr("coalesce(int(array_position(texts, text)) - 1, 0)")
        )
    rows = rows.select("doc_id", "digest", "variant")

    origin = F.expr(f"struct({len(history)} AS first_seen, variant)")
    if history:
        matches = (
            snapshot.matches(current).selectExpr(
                "*",
                f"struct({index} AS first_seen, known_variant AS variant) AS origin",
            )
            for index, snapshot in enumerate(history)
        )
        earliest = (
            reduce(DataFrame.union, matches)
            .groupBy("digest", "variant")
            .agg(F.min("origin").alias("origin"))
        )
        rows = balanced_join(
            rows, stage(earliest), ["digest", "variant"], "left", costly_left=True
        )
        origin = F.coalesce("origin", origin)
    return current, rows.select("doc_id", "digest", origin.alias("origin")).select(
        "doc_id", "digest", "origin.*"
    )


def find_exact_duplicates(
    docs: DataFrame, batches: int = 2, digest: DigestFunction = sha256
) -> DataFrame:
    """Flag exact duplicates by ingesting the table in `batches` ranges of `doc_id`, returning one row per input row.

    The columns are `doc_id`, `keep_id` (the survivor's id), `group_size`, `kept` and `digest`. Texts of any length
    are compared byte for byte, with null treated as empty. The largest `doc_id` survives, with null ids ranked last.
    Among tied or fully identical rows, exactly one is `kept`.
    """
    require_positive_int(batches, "batches")

    def ingest_all() -> DataFrame:
        history, batch_results = [], []
        for batch in _split_by_id_range(docs.select(doc_id(), "text"), batches):
            snapshot, rows = ingest_batch(
                batch, history, new_scoped_path(docs.sparkSession), digest
            )
            history.append(snapshot)
            batch_results.append(rows)
        flagged = select_survivors(
            reduce(DataFrame.union, batch_results),
            ["digest", "first_seen", "variant"],
            F.col("doc_id"),
        )
        return flagged.select("doc_id", "keep_id", "group_size", "kept", "digest")

    return stage_result(docs.sparkSession, ingest_all)


def _split_by_id_range(docs: DataFrame, count: int) -> list[DataFrame]:
    """Split all rows into id ranges of roughly equal row count. Null ids go in the first range."""
    (quantiles,) = docs.select(
        F.percentile_approx("doc_id", [index / count for index in range(count)])
    ).first()
    bounds = sorted(set((quantiles or [])[1:]))
    if not bounds:
        return [docs]
    key = F.col("doc_id")
    inner_ranges = [(key > low) & (key <= high) for low, high in pairwise(bounds)]
    return [
        docs.filter(predicate)
        for predicate in [
            key.isNull() | (key <= bounds[0]),
            *inner_ranges,
            key > bounds[-1],
        ]
    ]


def _with_shard_keys(entries: DataFrame, num_shards: int) -> DataFrame:
    return entries.selectExpr(
        "digest",
        "xxhash64(digest) AS key",
        f"pmod(xxhash64(digest), {num_shards}) AS share",
    )


def _build_fuse_filter(keys: pa.Table) -> pa.Table:
    return pa.table(
        {
            "share": keys["share"][:1],
            "bits": [FuseFilter.build(keys["key"].to_numpy()).to_bytes()],
        }
    )


def _probe_fuse_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    digests = keys.select(["digest"])
    if not len(filters):
        return digests.slice(0, 0)
    return digests.filter(
        FuseFilter.from_bytes(filters["bits"][0].as_py()).may_contain(
            keys["key"].to_numpy()
        )
    )
