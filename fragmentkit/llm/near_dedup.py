"""Detect near-duplicate documents using weighted MinHash over TF-IDF shingles."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.llm.blocks import pack_blocks
from fragmentkit.llm.documents import (
    doc_id,
    document_key,
    select_survivors,
    sha256,
    valid_text,
    join_document_results,
)
from fragmentkit.llm.exchange import with_corpus_counts
from fragmentkit.llm.kernels.arrays import (
    list_array,
    lists_to_numpy,
    mix64,
    counts_to_offsets,
    runs,
)
from fragmentkit.llm.kernels.weighted_sampling import (
    WeightedMinHash,
    weighted_intersection,
)
from fragmentkit.llm.kernels.words import split_words
from fragmentkit.llm.linking import PairMatcher, Summaries, cluster_items
from fragmentkit.llm.staging import stage, stage_result
from fragmentkit.operators.joins import balanced_join

BLOCK_BYTES = 4 << 20
BYTES_PER_WORD = 6
# Floating-point tolerance for sums of weights, so that a pair exactly at the threshold still matches.
ROUNDING = 1e-9

ITEM_SCHEMA = """
    node bigint, digest binary, postings array<struct<key: bigint, indexed: boolean>>,
    summary struct<private: double, total: double>,
    content struct<shingles: array<bigint>, weights: array<float>, total: double>
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle weighting and LSH settings for near-duplicate detection.

    A shingle's weight is (1 + ln tf) * (1 + ln((s + N) / (s + df))), computed over the N distinct texts, where
    s = max(`smoothing` * N, 1). With a constant s, the weight of an edited word would grow with the corpus and
    eventually split the largest clusters of near duplicates.

    With the default bands, the false negative rate at a weighted Jaccard similarity of 0.8 is three in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_samples: int = 5
    smoothing: float = 0.01

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_samples) < 1
        ):
            raise ValueError(
                f"the threshold must lie in (0, 1] and all counts must be positive, got {self}"
            )
        if not 0 <= self.smoothing <= 1:
            raise ValueError(f"smoothing must lie in [0, 1], got {self.smoothing!r}")

    def weights(
        self, term_freq: np.ndarray, doc_freq: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Return smoothed TF-IDF weights for shingles in a corpus of `num_texts` distinct texts."""
        prior = max(self.smoothing * num_texts, 1)
        return (
            (1 + np.log(term_freq))
            * (1 + np.log((prior + num_texts) / (prior + doc_freq)))
        ).astype(np.float32)


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each input row's `doc_id`, its cluster's `class_id` and `class_size`, and a `kept` flag.

    Near duplicates are clustered transitively. The smallest `doc_id` identifies the cluster and is kept; if rows tie
    or are exact duplicates, exactly one is kept. A text shorter than a shingle counts as one shingle. Texts with no
    words, including null and empty ones, only match identical texts. Texts are compared in full, without truncation.
    """
    return _cluster_documents(docs, similarity).selectExpr(
        "doc_id", "keep_id AS class_id", "group_size AS class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their original columns."""
    grouped = (
        _cluster_documents(docs, similarity)
        .filter("group_size > 1")
        .groupBy("document")
    )
    keep_flags = stage(
        grouped.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("repeats"))
    )
    survivors = (
        join_document_results(docs, keep_flags)
        .filter("kept IS NULL OR kept AND repeats = 1")
        .select("doc")
    )
    repeated = keep_flags.filter("kept AND repeats > 1")
    if not repeated.isEmpty():
        deduped = (
            join_document_results(docs, repeated)
            .filter("kept")
            .groupBy("document")
            .agg(F.first("doc").alias("doc"))
        )
        survivors = survivors.union(deduped.select("doc"))
    return survivors.select("doc.*")


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    spark = docs.sparkSession
    min_similarity = similarity.threshold - ROUNDING

    def could_match(a: Summaries, b: Summaries) -> np.ndarray:
        max_intersection = np.minimum(
            a["total"] - a["private"], b["total"] - b["private"]
        )
        return max_intersection >= min_similarity * (
            a["total"] + b["total"] - max_intersection
        )

    def read_vectors(vectors: pa.StructArray) -> list[tuple]:
        shingles, weights, totals = vectors.flatten()
        return list(
            zip(
                lists_to_numpy(shingles),
                lists_to_numpy(weights),
                totals.to_pylist(),
                strict=True,
            )
        )

    def matches(a: tuple, b: tuple) -> bool:
        intersection = weighted_intersection(*a[:2], *b[:2])
        return intersection >= min_similarity * (a[2] + b[2] - intersection)

    def find_clusters() -> DataFrame:
        sketches = stage_result(spark, lambda: _build_sketches(docs, similarity))
        return cluster_items(sketches, PairMatcher(could_match, read_vectors, matches))

    clusters = stage_result(spark, find_clusters)
    doc_digests = stage(
        docs.select(doc_id(), document_key(), sha256(valid_text()).alias("digest"))
    )
    members = balanced_join(doc_digests, clusters, ["digest"], "left")
    members = members.select(
        "doc_id", "document", F.coalesce("class_key", "digest").alias("class_key")
    )
    return select_survivors(
        members, ["class_key"], F.struct(F.bitwise_not("doc_id"), "document")
    )


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the LSH band keys and weighted shingle vector for each distinct text that could have a near duplicate.

    A shingle unique to one text contributes only to the Jaccard union, so it is omitted from the stored vector. Texts
    with too much of this `private` weight cannot reach the threshold with any other text and are pruned.
    """
    texts = (
        docs.select(valid_text()).distinct().withColumn("digest", sha256(F.col("text")))
    )
    blocks = pack_blocks(texts, "text", BLOCK_BYTES)
    num_texts = blocks.rows

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ngrams = split_words(block["text"]).ngrams(
            similarity.shingle_words, keep_short=True
        )
        order = np.argsort(ngrams.hashes, kind="stable")
        starts, term_freq = runs(ngrams.hashes[order], ngrams.text_no[order])
        return ngrams.hashes[order[starts]], ngrams.text_no[order[starts]], term_freq

    def build_items(
        block_id: int,
        block: pa.Table,
        lookup_counts: Callable[[np.ndarray], np.ndarray],
    ) -> pa.Table:
        shingles, text_idx, term_freq = count_shingles(block)
        doc_freq = lookup_counts(shingles)
        weights = similarity.weights(term_freq, doc_freq, num_texts)
        total = np.bincount(text_idx, weights, len(block)).astype(np.float64)
        private = np.bincount(text_idx, weights * (doc_freq == 1), len(block)).astype(
            np.float64
        )
        is_candidate = (total > 0) & (
            total - private >= (similarity.threshold - ROUNDING) * total
        )

        candidates, entries = np.flatnonzero(is_candidate), np.flatnonzero(
            is_candidate[text_idx]
        )
        entries = entries[
            np.lexsort((shingles[entries].view(np.int64), text_idx[entries]))
        ]
        shared = entries[doc_freq[entries] > 1]
        sizes, shared_sizes = (
            np.bincount(text_idx[i], minlength=len(block))[candidates]
            for i in (entries, shared)
        )
        vectors = [
            list_array(values[shared], shared_sizes)
            for values in (shingles.view(np.int64), weights)
        ]
        return pa.table(
            {
                "node": (block_id << 32) + candidates,
                "digest": block["digest"].take(candidates),
                "postings": _band_postings(
                    shingles[entries], weights[entries], sizes, similarity
                ),
                "summary": pa.StructArray.from_arrays(
                    [private[candidates], total[candidates]], ["private", "total"]
                ),
                "content": pa.StructArray.from_arrays(
                    [*vectors, total[candidates]], ["shingles", "weights", "total"]
                ),
            }
        )

    estimated_keys = blocks.bytes // BYTES_PER_WORD
    return with_corpus_counts(
        blocks,
        lambda block: count_shingles(block)[0],
        estimated_keys,
        build_items,
        ITEM_SCHEMA,
    )


def _band_postings(
    shingles: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> pa.Array:
    num_samples = similarity.bands * similarity.band_samples
    minhash = WeightedMinHash(num_samples)
    signatures = np.zeros((len(sizes), num_samples), np.uint64)
    for row, (start, end) in enumerate(pairwise(counts_to_offsets(sizes))):
        signatures[row] = minhash(shingles[start:end], weights[start:end])
    keys = (
        mix64(signatures ^ mix64(np.arange(num_samples)))
        .reshape(-1, similarity.band_samples)
        .sum(axis=1)
        .view(np.int64)
    )
    postings = pa.StructArray.from_arrays(
        [keys, np.ones(len(keys), bool)], ["key", "indexed"]
    )
    return list_array(postings, np.full(len(sizes), similarity.bands))
