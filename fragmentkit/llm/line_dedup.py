"""Remove exact and near-duplicate lines across a corpus using a segment-partition edit distance join."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragmentkit.llm.blocks import pack_blocks
from fragmentkit.llm.documents import (
    document_key,
    sha256,
    valid_text,
    join_document_results,
)
from fragmentkit.llm.exchange import with_corpus_counts
from fragmentkit.llm.kernels.arrays import (
    flatten_bytes,
    list_array,
    counts_to_offsets,
    runs,
)
from fragmentkit.llm.kernels.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    SKETCH_WORDS,
    EditThreshold,
    build_bigram_sketches,
)
from fragmentkit.llm.linking import PairMatcher, Summaries, cluster_items
from fragmentkit.llm.staging import stage, stage_result
from fragmentkit.operators.joins import balanced_join
from fragmentkit.plans.barriers import with_columns_once

BLOCK_BYTES = 4 << 20
DEFAULT_RULE = EditThreshold()
PADDING = " \t\r\f\v"
DIGEST_BYTES = 16

SKETCH = [f"sketch_{word}" for word in range(SKETCH_WORDS)]
ITEM_SCHEMA = f"""
    node bigint, digest binary, postings array<struct<key: bigint, indexed: boolean>>,
    summary struct<oddness: bigint, length: bigint, {", ".join(f"{name}: bigint" for name in SKETCH)}>,
    content string
"""


def remove_repeated_lines(
    docs: DataFrame, threshold: EditThreshold = DEFAULT_RULE
) -> DataFrame:
    """Remove duplicate lines from each row's `text` and list their zero-based line numbers in `removed_lines`.

    Lines are split on line feeds, trimmed and compared by character. Lines that match under `threshold` are clustered
    transitively, and only the first line of each cluster is kept, ordered by `doc_id` (nulls last) and then line
    number. Different texts with the same ID are ordered deterministically.

    Blank lines are always kept, and null or empty texts are unchanged. Rows with the same ID and text count as one
    document and all get the same result. There is no limit on line or text length.
    """
    removals = stage_result(
        docs.sparkSession, lambda: _lines_to_remove(docs, threshold)
    )
    lines = F.when(F.col("removed").isNotNull(), F.split("doc.text", "\n"))
    joined = with_columns_once(join_document_results(docs, removals), {"lines": lines})
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(deduped_text)
    doc = (
        F.col("doc")
        .withField("text", text)
        .withField("removed_lines", F.coalesce("removed", F.array()))
    )
    return joined.select(doc.alias("doc")).select("doc.*")


def _lines_to_remove(docs: DataFrame, threshold: EditThreshold) -> DataFrame:
    spark = docs.sparkSession
    keyed_docs = docs.select(document_key(), valid_text())
    lines = keyed_docs.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(PADDING))).filter(
        "line != ''"
    )

    def could_match(a: Summaries, b: Summaries) -> np.ndarray:
        hamming_dist = sum(
            np.bitwise_count((a[name] ^ b[name]).view(np.uint64)).astype(np.int64)
            for name in SKETCH
        )
        return hamming_dist <= SKETCH_BITS_PER_EDIT * threshold.edits(
            np.minimum(a["length"], b["length"])
        )

    def find_clusters() -> DataFrame:
        candidates = stage_result(
            spark, lambda: _lines_with_shared_segments(lines, threshold)
        )
        return cluster_items(
            candidates,
            PairMatcher(
                could_match, lambda values: values.to_pylist(), threshold.matches
            ),
        )

    clusters = stage_result(spark, find_clusters)
    occurrences = stage(
        lines.select(F.struct("document", "line_no").alias("place"), _digest())
    )
    members = balanced_join(occurrences, clusters, ["digest"], "left")
    members = stage(
        members.select("place", F.coalesce("class_key", "digest").alias("class_key"))
    )
    cluster_stats = members.groupBy("class_key").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    duplicates = balanced_join(
        members, stage(cluster_stats.filter("size > 1")), ["class_key"]
    ).filter("place != first")
    return duplicates.groupBy("place.document").agg(
        F.sort_array(F.collect_set("place.line_no")).alias("removed")
    )


def _digest() -> Column:
    return F.substring(sha256(F.col("line")), 1, DIGEST_BYTES).alias("digest")


def _lines_with_shared_segments(
    lines: DataFrame, threshold: EditThreshold
) -> DataFrame:
    """Return the distinct lines that have segment keys occurring more than once in the corpus, with those keys."""
    blocks = pack_blocks(
        lines.select("line").distinct().select("line", _digest()), "line", BLOCK_BYTES
    )

    def decode_code_points(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            flatten_bytes(block["line"])[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        return code_points, counts_to_offsets(pc.utf8_length(block["line"]).to_numpy())

    def build_items(
        block_id: int,
        block: pa.Table,
        lookup_counts: Callable[[np.ndarray], np.ndarray],
    ) -> pa.Table:
        code_points, offsets = decode_code_points(block)
        keys, line_idx, indexed = threshold.segment_keys(code_points, offsets)
        order = np.argsort(keys)
        key_counts = np.empty(len(keys), np.int64)
        key_counts[order] = lookup_counts(keys[order])

        shared = np.flatnonzero(key_counts > 1)
        shared = shared[np.argsort(line_idx[shared], kind="stable")]
        starts, sizes = runs(line_idx[shared])
        candidates = line_idx[shared[starts]]
        lengths = np.diff(offsets)[candidates]
        # The line with the most frequent keys is the likeliest original of its near duplicates, so it is the best hub.
        rarity = -np.bincount(line_idx, key_counts, len(block))[candidates].astype(
            np.int64
        )
        sketches = build_bigram_sketches(code_points, offsets[candidates], lengths)
        postings = pa.StructArray.from_arrays(
            [keys[shared].view(np.int64), indexed[shared]], ["key", "indexed"]
        )
        return pa.table(
            {
                "node": (block_id << 32) + candidates,
                "digest": block["digest"].take(candidates),
                "postings": list_array(postings, sizes),
                "summary": pa.StructArray.from_arrays(
                    [rarity, lengths, *sketches.T], ["oddness", "length", *SKETCH]
                ),
                "content": block["line"].take(candidates),
            }
        )

    def extract_keys(block: pa.Table) -> np.ndarray:
        return threshold.segment_keys(*decode_code_points(block))[0]

    keys_per_line = (threshold.max_edits + 1) ** 3 // 2
    return with_corpus_counts(
        blocks, extract_keys, blocks.rows * keys_per_line, build_items, ITEM_SCHEMA
    )
