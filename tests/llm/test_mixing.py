"""Tests for balanced sampling with the cube method and for mixing sources to their target sizes."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fragmentkit.functions.literals import create_literal_df
from fragmentkit.llm import mixing
from fragmentkit.llm.kernels.cube import run_flight_phase, is_undecided
from fragmentkit.llm.mixing import (
    MixConfig,
    cyclic_weights,
    sample_copy_counts,
    mix_documents,
    word_count,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import edge_case_rows

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"


def expected_targets(sizes: dict) -> dict:
    """Return source targets for cyclic weights 5, 2, 1, capping each at 3x its size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = rng.random(24)
    sizes = rng.choice([0, 5, 5, 5, 40, 900], 24)
    samples = np.array([run_flight_phase(probs, sizes, 2, rng) for _ in range(2000)])
    assert is_undecided(samples).sum(axis=1).max() <= 2
    assert np.allclose(samples.sum(axis=1), probs.sum()) and np.allclose(
        samples @ sizes, probs @ sizes
    )
    assert np.abs(samples.mean(axis=0) - probs).max() < 0.04


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr(mixing, "FLIGHT_UNITS", 100)
    rng = random.Random(8)
    sources = (
        ["hot"] * 1500
        + ["b"] * 500
        + ["Z"] * 20
        + ["é"] * 600
        + [None] * 400
        + ["a"] * 110
    )
    rows = [
        (doc_id, source, int(rng.lognormvariate(4, 1)))
        for doc_id, source in enumerate(sources)
    ]
    docs = create_literal_df(spark, rows, SIZED_DOCUMENT_SCHEMA)
    weights = cyclic_weights(docs, (5, 2, 1))
    sampled_rows = sample_copy_counts(docs, weights, F.col("size")).collect()

    rows_by_source = defaultdict(list)
    for row in sampled_rows:
        rows_by_source[row.doc.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    assert sorted(row.doc.doc_id for row in sampled_rows) == list(range(len(rows)))
    for source, target in expected_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / sizes[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(abs(row.copies - rate) < 1 for row in source_rows)
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, rel=0.005
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=6
        )
    reordered_df = create_literal_df(spark, rows[::-1], SIZED_DOCUMENT_SCHEMA).coalesce(
        2
    )
    assert_same_rows(
        sample_copy_counts(reordered_df, weights, F.col("size")).collect(), sampled_rows
    )


def test_excludes_unweighted_sources_and_caps_copies_at_max_repeats(spark):
    docs = create_literal_df(
        spark, [(i, "abc"[i % 3], 10) for i in range(9)], SIZED_DOCUMENT_SCHEMA
    )
    weights = create_literal_df(
        spark, [("a", 1.0), ("b", 0.0), ("absent", 9.0)], "source string, weight double"
    )
    sampled_df = sample_copy_counts(
        docs, weights, F.col("size"), MixConfig(scale=5, max_repeats=2)
    )
    actual = {(row.doc.source, row.target, row.copies) for row in sampled_df.collect()}
    assert actual == {("a", 60, 2), ("b", 0, 0), ("c", 0, 0)}


def test_edge_case_rows(odd_docs):
    weights = cyclic_weights(odd_docs, (5, 2, 1))
    sampled_rows = sample_copy_counts(odd_docs, weights, word_count()).collect()
    expected = [
        (*row, len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")))
        for row in edge_case_rows()
    ]
    assert_same_rows([(*row.doc[:4], row.size) for row in sampled_rows], expected)
    sizes = Counter()
    for row in expected:
        sizes[row[3]] += row[4]
    assert {row.doc.source: row.target for row in sampled_rows} == pytest.approx(
        expected_targets(sizes)
    )

    mixed_df = mix_documents(odd_docs, weights)
    assert mixed_df.columns == odd_docs.columns
    assert_same_rows(
        mixed_df, [row.doc for row in sampled_rows for _ in range(row.copies)]
    )


def test_empty_input(no_docs):
    assert mix_documents(no_docs, cyclic_weights(no_docs, (5, 2, 1))).collect() == []
