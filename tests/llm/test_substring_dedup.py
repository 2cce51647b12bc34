"""Tests for suffix sorting and substring deduplication against brute-force implementations."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fragmentkit.functions.literals import create_literal_df
from fragmentkit.llm import substring_dedup, suffix_sort
from fragmentkit.llm.blocks import pack_blocks
from fragmentkit.llm.kernels import anchors
from fragmentkit.llm.kernels.arrays import flatten_bytes
from fragmentkit.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import documents, edge_case_rows, random_text


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    seen, results = set(), []
    for doc_id, text in sorted(
        texts, key=lambda row: (row[0] is None, row[0], zlib.crc32(row[1]))
    ):
        removed_spans = []
        for start in range(len(text) - window + 1):
            if (substring := text[start : start + window]) not in seen:
                seen.add(substring)
            elif removed_spans and removed_spans[-1][1] >= start:
                removed_spans[-1] = (removed_spans[-1][0], start + window)
            else:
                removed_spans.append((start, start + window))
        bounds = [0, *(bound for span in removed_spans for bound in span), len(text)]
        deduped_text = b"".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        results.append((doc_id, len(text), removed_spans, deduped_text))
    return sorted(results, key=repr)


def collect_dedup_results(docs, window: int) -> list[tuple]:
    rows = remove_repeated_passages(docs, window).collect()
    return sorted(
        (
            (r.doc_id, r.n_bytes, [tuple(span) for span in r.removed], bytes(r.kept))
            for r in rows
        ),
        key=repr,
    )


@pytest.mark.parametrize("depth", [7, 11, 100])
def test_suffix_ranks_match_lexicographic_prefix_order(
    spark, tiny_limits, monkeypatch, depth
):
    monkeypatch.setattr(suffix_sort, "RANGE_SUFFIXES", 600)
    rng = random.Random(depth)
    base = bytes(rng.choices(b"\x00\x01\xff", k=400))
    strings = [b"", b"\x00" * 250, b"ab" * 120, base]
    for _ in range(40):
        substring = bytearray(base[rng.randrange(100) : rng.randrange(150, 400)])
        substring[rng.randrange(len(substring))] = rng.choice(b"\x00\x01\xff")
        strings.append(bytes(substring))
    df = create_literal_df(
        spark,
        [(1000 * i, s) for i, s in enumerate(strings)],
        "origin bigint, symbols binary",
    )

    def build_rank_table(positions, ranks, is_repeat):
        return pa.table({"place": positions, "rank": ranks, "is_repeat": is_repeat})

    blocks = pack_blocks(df.coalesce(2), "symbols", 1200)
    rows = suffix_sort.sort_suffixes(
        blocks, depth, build_rank_table, "place bigint, rank bigint, is_repeat boolean"
    ).collect()
    rows.sort(key=lambda row: (row.rank, row.place))
    expected = sorted(
        (s[k : k + depth], 1000 * i + k)
        for i, s in enumerate(strings)
        for k in range(len(s) - depth + 1)
    )
    ties = [
        k > 0 and expected[k][0] == expected[k - 1][0] for k in range(len(expected))
    ]
    assert [row.place for row in rows] == [position for _, position in expected]
    assert [
        k > 0 and rows[k].rank == rows[k - 1].rank for k in range(len(rows))
    ] == ties
    assert [row.is_repeat for row in rows] == ties


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 40), st.randoms(use_true_random=False))
def test_prefilter_keeps_every_repeated_window_exactly_once(window, rng):
    base = rng.randbytes(60)
    texts = [
        rng.randbytes(rng.randrange(9))
        + base[rng.randrange(30) : rng.randrange(30, 61)]
        for _ in range(4)
    ]
    data, offsets = flatten_bytes(
        pa.array([text + rng.randbytes(rng.randrange(9)) for text in texts])
    )
    prefilter = anchors.RepeatPrefilter(window)
    selected_anchors = prefilter.anchors(data, offsets)
    _, fingerprint_ids, counts = np.unique(
        selected_anchors.prints, return_inverse=True, return_counts=True
    )
    starts, ends, _ = prefilter.stretches(
        selected_anchors, counts[fingerprint_ids] > 1, offsets
    )

    candidates = [
        k
        for start, end in zip(starts, ends, strict=True)
        for k in range(start, end - window + 1)
    ]
    positions = [
        k
        for start, end in zip(offsets, offsets[1:], strict=False)
        for k in range(start, end - window + 1)
    ]
    substrings = [data[k : k + window].tobytes() for k in positions]
    assert len(candidates) == len(set(candidates))
    assert (
        {
            k
            for k, s in zip(positions, substrings, strict=True)
            if substrings.count(s) > 1
        }
        <= set(candidates)
        <= set(positions)
    )


def test_repeated_passage_removal_matches_brute_force(spark, tiny_limits, monkeypatch):
    monkeypatch.setattr(substring_dedup, "TEXT_BLOCK_BYTES", 6000)
    monkeypatch.setattr(substring_dedup, "STRETCH_BLOCK_BYTES", 5000)
    monkeypatch.setattr(suffix_sort, "RANGE_SUFFIXES", 6000)
    monkeypatch.setattr(anchors, "SLAB", 333)
    monkeypatch.setattr(anchors, "STRETCH_WINDOWS", 150)
    rng = random.Random(1)
    shared = random_text(rng, 80, "south")
    boundary = random_text(rng, 40)
    texts = [
        random_text(rng, 20)
        + shared[rng.randrange(200) : rng.randrange(250, 600)]
        + random_text(rng, 9)
        for _ in range(60)
    ]
    texts += [
        "<" + boundary[:99] + ">",
        "[" + boundary[:99] + "]",
        boundary[100:200],
        "(" + boundary[100:200] + ")",
        "abc" * 200,
    ]
    texts += [shared, shared, random_text(rng, 30) * 3, "short", "short"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    assert collect_dedup_results(documents(spark, rows), 100) == brute_force_dedup(
        rows, 100
    )


def test_edge_case_rows(odd_docs):
    assert collect_dedup_results(odd_docs, 100) == brute_force_dedup(
        edge_case_rows(), 100
    )


def test_empty_input(no_docs):
    assert collect_dedup_results(no_docs, 100) == []
