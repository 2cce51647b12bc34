"""Tests for weighted MinHash clustering against a brute-force all-pairs comparison."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fragmentkit.functions.literals import create_literal_df
from fragmentkit.llm import near_dedup
from fragmentkit.llm.kernels.arrays import mix64
from fragmentkit.llm.kernels.weighted_sampling import WeightedMinHash
from fragmentkit.llm.linking import PairMatcher, cluster_items
from fragmentkit.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    brute_force_components,
    documents,
    edge_case_rows,
    random_text,
    words,
)


def brute_force_clusters(texts: list[str]) -> list[int]:
    def count_shingles(text: str) -> Counter:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return Counter(
            tuple(tokens[k : k + 5]) for k in range(max(len(tokens) - 4, bool(tokens)))
        )

    def is_near_duplicate(a: int, b: int) -> bool:
        intersection = sum((vectors[a] & vectors[b]).values())
        return texts[a] == texts[b] or 0 < intersection >= 0.8 * sum(
            (vectors[a] | vectors[b]).values()
        )

    doc_freq = Counter(
        shingle for text in set(texts) for shingle in count_shingles(text)
    )
    idf = {
        shingle: 1 + math.log((1 + len(set(texts))) / (1 + count))
        for shingle, count in doc_freq.items()
    }
    vectors = [
        Counter(
            {s: (1 + math.log(tf)) * idf[s] for s, tf in count_shingles(text).items()}
        )
        for text in texts
    ]
    return brute_force_components(len(texts), is_near_duplicate)


@pytest.mark.parametrize("size", [3, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    minhash = WeightedMinHash(4000)
    elements = mix64(np.arange(1, size + 1))
    a, b = rng.uniform(0.2, 12, (2, size)).astype(np.float32)
    collision_rate = (minhash(elements, a) == minhash(elements[::-1], b[::-1])).mean()
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03
    )


def test_clusters_match_brute_force(spark, tiny_limits, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 15_000)
    rng = random.Random(3)
    texts = ["tiny text", "Tiny, text!", "tiny", "?!", "?!", "!?"]
    for length, num_copies, accumulate_edits in [
        (200, 40, False),
        (150, 15, True),
        (60, 8, False),
        (90, 6, True),
    ]:
        original = words(rng, length)
        texts.append(" ".join(original).upper())
        for _ in range(num_copies):
            variant = original if accumulate_edits else list(original)
            for _ in range(rng.randint(0, 3)):
                variant[rng.randrange(length)] = random_text(rng, 1)
            texts.append(" ".join(variant))
    footer = random_text(rng, 50)
    texts += [f"{random_text(rng, rng.randint(1, 40))} {footer}" for _ in range(20)]
    rng.shuffle(texts)

    labels = brute_force_clusters(texts)
    expected = [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert 20 < len(set(labels)) < 70
    assert_same_rows(
        find_near_duplicates(documents(spark, list(enumerate(texts)))), expected
    )


def test_weights_do_not_grow_with_corpus_size():
    small, large = (
        SimilarityConfig().weights(np.ones(2), np.array([1, num_docs // 3]), num_docs)
        for num_docs in (30_000, 3 * 10**10)
    )
    assert small[0] > 2 * small[1]
    assert large == pytest.approx(small, rel=0.001)


@pytest.mark.parametrize(
    ("similarity", "family_classes"),
    [(SimilarityConfig(), 1), (SimilarityConfig(smoothing=0), 600)],
)
def test_smoothing_prevents_splitting_cluster_covering_a_third_of_corpus(
    spark, similarity, family_classes
):
    rng = random.Random(4)
    prefix = random_text(rng, 70)
    suffix = random_text(rng, 70)
    texts = [f"{prefix} {i} {suffix}" for i in range(600)] + [
        random_text(rng, 20) for _ in range(1200)
    ]
    deduped_rows = (
        find_near_duplicates(documents(spark, list(enumerate(texts))), similarity)
        .filter("kept")
        .collect()
    )
    assert sorted(row.doc_id for row in deduped_rows) == [
        *range(family_classes),
        *range(600, 1800),
    ]


def test_clustering_compares_each_duplicate_once_and_finds_non_hub_edges(spark):
    values = [5] * 500 + [100, 101, 102, 300]
    schema = """node bigint, digest binary, postings array<struct<key: bigint, indexed: boolean>>,
        summary struct<value: int>, content int"""
    rows = [
        (node, b"%d" % node, [(0, True)], (value,), value)
        for node, value in enumerate(values)
    ]
    duplicate_comparisons = spark.sparkContext.accumulator(0)

    def is_match(a, b):
        duplicate_comparisons.add(int(a == b == 5))
        return abs(a - b) <= 1

    matcher = PairMatcher(
        lambda a, b: abs(a["value"] - b["value"]) < 150,
        lambda contents: contents.to_pylist(),
        is_match,
    )
    clusters_df = cluster_items(create_literal_df(spark, rows, schema), matcher)
    assert sorted(
        Counter(bytes(row.class_key) for row in clusters_df.collect()).values()
    ) == [3, 500]
    assert duplicate_comparisons.value == 499


def test_edge_case_rows(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    # Dropped: the empty text, the second null text, the repeated row, and the duplicate with a null ID.
    expected = [row for i, row in enumerate(edge_case_rows()) if i not in (1, 10, 4, 7)]
    assert deduped_df.columns == odd_docs.columns
    assert_same_rows(deduped_df.select("doc_id", "text", "lang", "source"), expected)


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
    with pytest.raises(ValueError, match="smoothing"):
        SimilarityConfig(smoothing=-1)
