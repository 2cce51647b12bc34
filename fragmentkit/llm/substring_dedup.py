"""Exact substring deduplication: remove long passages seen earlier in the corpus, using a distributed suffix sort.

Sorting shuffles tens of bytes per suffix, so two lossless steps reduce the input first: identical texts are
deduplicated to their earliest copy, and a prefilter drops spans that cannot be part of a duplicate. The remaining
suffixes are sorted, and each suffix that matches an earlier one has its bytes marked for removal.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.llm.blocks import Blocks, pack_blocks
from fragmentkit.llm.documents import DOCUMENT_KEY_TYPE, doc_id, document_key, raw_text
from fragmentkit.llm.exchange import with_corpus_counts
from fragmentkit.llm.kernels.anchors import RepeatPrefilter
from fragmentkit.llm.kernels.arrays import flatten_bytes, list_array, merge_intervals
from fragmentkit.llm.staging import stage, stage_result
from fragmentkit.llm.suffix_sort import sort_suffixes
from fragmentkit.plans.scratch import outliving_scope, scratch_scope

TEXT_BLOCK_BYTES = 4 << 20
STRETCH_BLOCK_BYTES = 1 << 20
# A corpus position stores the byte offset in this many low bits and the block ID in the high bits.
OFFSET_BITS = 32

ORIGINAL_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, original struct<doc_id: bigint, n_bytes: bigint>"
)
SPANS = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that also starts earlier in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` byte ranges, and the remaining bytes
    as `kept`. A range may split a UTF-8 character, so `kept` is binary. Matches never cross document boundaries,
    may overlap, and are computed against the original input.

    Documents are ordered by `doc_id` (nulls last), then by CRC-32. Among fully duplicate rows, one is treated as
    the first occurrence. Nothing is removed from null, empty or short texts, and there is no limit on text length.
    """
    if min_bytes < 2:
        raise ValueError(f"a passage has at least 2 bytes, got {min_bytes!r}")
    texts = docs.select(doc_id(), raw_text().cast("binary").alias("text"))
    texts = texts.withColumn("n_bytes", F.length("text").cast("bigint"))
    long_texts = texts.filter(F.col("n_bytes") >= min_bytes)
    ranges = stage_result(
        docs.sparkSession, lambda: _find_ranges_to_remove(long_texts, min_bytes)
    )

    originals = (
        long_texts.withColumn("document", document_key())
        .dropDuplicates(["document"])
        .join(ranges, "document")
    )
    segments = """zip_with(array(0L) || removed.end, removed.start || array(n_bytes),
        (start, end) -> string(substring(text, int(start) + 1, int(end - start))))"""
    deduplicated = originals.selectExpr(
        "doc_id", "n_bytes", "removed", f"binary(array_join({segments}, '')) AS kept"
    )
    duplicates = long_texts.select("doc_id", "n_bytes").exceptAll(
        ranges.select("original.*")
    )
    fully_removed = duplicates.selectExpr(
        "*", "array(named_struct('start', 0L, 'end', n_bytes))", "X''"
    )
    short_texts = texts.filter(F.col("n_bytes") < min_bytes).selectExpr(
        "doc_id", "n_bytes", "array()", "text"
    )
    return deduplicated.union(fully_removed).union(short_texts)


def _find_ranges_to_remove(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `removed` ranges for the first `document` with each text. Later duplicates are removed in full."""
    originals = (
        texts.groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("document", document_key())
    )
    # Spark collects a sample of the sort keys to the driver, so break ties by hash instead of by the full text.
    ordered = originals.orderBy(
        F.col("doc_id").asc_nulls_last(), F.crc32("text"), "document"
    )
    with scratch_scope(texts.sparkSession):
        corpus = pack_blocks(ordered, "text", TEXT_BLOCK_BYTES)
        with outliving_scope():
            doc_index = stage(
                corpus.map(
                    _list_texts, f"block bigint, start bigint, {ORIGINAL_SCHEMA}"
                )
            )
            candidate_spans = _find_candidate_spans(corpus, min_bytes)
    repeats = _find_repeated_ranges(candidate_spans, min_bytes).groupBy("owner")
    return (
        doc_index.groupBy("block")
        .cogroup(repeats)
        .applyInArrow(_merge_ranges_by_text, f"{ORIGINAL_SCHEMA}, removed {SPANS}")
    )


def _list_texts(block: int, content: pa.Table) -> pa.Table:
    _, offsets = flatten_bytes(content["text"])
    original = pa.table(
        {"doc_id": content["doc_id"], "n_bytes": np.diff(offsets)}
    ).to_struct_array()
    positions = {"block": np.full(len(content), block), "start": offsets[:-1]}
    return pa.table(positions | {"document": content["document"], "original": original})


def _find_candidate_spans(corpus: Blocks, min_bytes: int) -> Blocks:
    """Return spans that may contain duplicates, colocating similar ones so equal suffixes combine map-side."""
    prefilter = RepeatPrefilter(min_bytes)

    def hash_anchors(content: pa.Table) -> np.ndarray:
        return prefilter.anchors(*flatten_bytes(content["text"])).prints

    def extract_spans(
        block: int, content: pa.Table, get_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        data, offsets = flatten_bytes(content["text"])
        anchors = prefilter.anchors(data, offsets)
        order = np.argsort(anchors.prints)
        is_repeat = np.empty(len(anchors.prints), bool)
        is_repeat[order] = get_counts(anchors.prints[order]) > 1
        starts, ends, fingerprints = prefilter.stretches(anchors, is_repeat, offsets)
        symbols = pa.array(
            [
                data[start:end].tobytes()
                for start, end in zip(starts, ends, strict=True)
            ],
            pa.binary(),
        )
        positions = (block << OFFSET_BITS) + starts
        return pa.table(
            {
                "likeness": fingerprints.view(np.int64),
                "origin": positions,
                "symbols": symbols,
            }
        )

    schema = "likeness bigint, origin bigint, symbols binary"
    spans = with_corpus_counts(
        corpus,
        hash_anchors,
        2 * corpus.bytes // (prefilter.gap + 1),
        extract_spans,
        schema,
    )
    # Each task ends with a partially filled block, so cap the partition count at the number of text blocks.
    clustered = (
        spans.hint("rebalance", "likeness")
        .coalesce(max(corpus.count, 1))
        .sortWithinPartitions("likeness")
    )
    return pack_blocks(clustered.drop("likeness"), "symbols", STRETCH_BLOCK_BYTES)


def _find_repeated_ranges(candidate_spans: Blocks, min_bytes: int) -> DataFrame:
    def build_ranges(
        positions: np.ndarray, _: np.ndarray, is_repeat: np.ndarray
    ) -> pa.Table:
        lower, upper = merge_intervals(positions[is_repeat], positions[is_repeat] + 1)
        start = lower & ((1 << OFFSET_BITS) - 1)
        return pa.table(
            {
                "owner": lower >> OFFSET_BITS,
                "start": start,
                "end": start + upper - lower + min_bytes - 1,
            }
        )

    return sort_suffixes(
        candidate_spans,
        min_bytes,
        build_ranges,
        "owner bigint, start bigint, end bigint",
    )


def _merge_ranges_by_text(texts: pa.Table, ranges: pa.Table) -> pa.Table:
    """Merge a block's ranges per text. One byte of padding between texts prevents merging across documents."""
    texts = texts.sort_by("start")
    offsets, starts, ends = (
        column.to_numpy() for column in (texts["start"], ranges["start"], ranges["end"])
    )
    padding = np.searchsorted(offsets, starts, side="right") - 1
    (starts, ends), offsets = merge_intervals(
        starts + padding, ends + padding
    ), offsets + np.arange(len(texts))
    text_index = np.searchsorted(offsets, starts, side="right") - 1
    removed = pa.StructArray.from_arrays(
        [starts - offsets[text_index], ends - offsets[text_index]], ["start", "end"]
    )
    ranges_by_text = list_array(removed, np.bincount(text_index, minlength=len(texts)))
    return texts.select(["document", "original"]).append_column(
        "removed", ranges_by_text
    )
