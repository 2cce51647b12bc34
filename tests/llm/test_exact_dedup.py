"""Tests for exact deduplication and its underlying binary fuse filters and snapshots."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fragmentkit.llm import exact_dedup
from fragmentkit.llm.exact_dedup import Snapshot, find_exact_duplicates, ingest_batch
from fragmentkit.llm.kernels.binary_fuse import FuseFilter
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text, results = defaultdict(list), []
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0]), reverse=True
    ):
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        digest = hashlib.sha256(text.encode()).digest()
        results += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return results


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 200_000])
def test_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size + 50_000)
    fuse_filter = FuseFilter.from_bytes(
        FuseFilter.build(np.tile(keys[:size], 2)).to_bytes()
    )
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 1.4 / 256
    assert len(fuse_filter.slots) <= 1.2 * size + 400


def test_deduplicates_batch_against_reopened_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_KEYS", 50)
    existing_docs = documents(spark, [(i, f"text {i}") for i in range(100)])
    Snapshot.seal(existing_docs, str(tmp_path / "first"))
    with pytest.raises(FileExistsError):
        Snapshot.seal(existing_docs, str(tmp_path / "first"))

    first_snapshot = Snapshot.open(spark, str(tmp_path / "first"))
    batch_df = documents(spark, [(i, f"text {i}") for i in range(90, 2000)])
    second_snapshot, result_df = ingest_batch(
        batch_df, [first_snapshot], str(tmp_path / "second")
    )
    assert sorted(
        row.doc_id for row in result_df.filter("first_seen = 0").collect()
    ) == list(range(90, 100))
    assert 10 <= first_snapshot.screen(second_snapshot).count() < 35
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("bucketed")
    ]


def test_resolves_hash_collisions_by_comparing_bytes(spark, tiny_limits):
    rng = random.Random(2)
    texts = [random_text(rng, 5) for _ in range(40)] + [
        "Case",
        "case",
        "case ",
        "é",
        "é",
    ]
    rows = [(i, texts[0] if i % 3 == 0 else rng.choice(texts)) for i in range(300)]
    result_df = find_exact_duplicates(
        documents(spark, rows), 3, lambda text: F.to_binary(F.hex(F.crc32(text) % 4))
    )
    assert_same_rows(
        result_df.drop("digest"), [row[:4] for row in brute_force_dedup(rows)]
    )


def test_handles_edge_case_rows(odd_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs), brute_force_dedup(edge_case_rows())
    )


def test_handles_empty_corpus(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
