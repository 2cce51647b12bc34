"""Tests for decontamination by seeded alignment of documents against benchmark items."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fragmentkit.functions.literals import create_literal_df
from fragmentkit.llm import decontamination
from fragmentkit.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from fragmentkit.llm.kernels.alignment import best_alignment, best_alignments
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text, words

ITEM_SCHEMA = "item_id bigint, text string"


def smith_waterman(a: list, b: list) -> int:
    best, row = 0, [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if x == y else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best = max(best, *row)
    return best


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_alignment_scores_and_spans(item, passage):
    score, start, end = best_alignment(np.array(item), np.array(passage))
    assert (
        score
        == smith_waterman(item, passage)
        == smith_waterman(item, passage[start:end])
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), max_size=5),
            st.lists(st.integers(0, 3), max_size=20),
        )
    )
)
def test_batched_alignment_matches_single_pair_alignment(pairs):
    items, passages = (
        [np.array(pair[side], np.int64) for pair in pairs] for side in (0, 1)
    )
    assert best_alignments(items, passages).T.tolist() == [
        list(x) for x in map(best_alignment, items, passages)
    ]


@pytest.mark.parametrize("bitmap_words", [1, 1 << 21])
def test_find_contamination_matches_brute_force(
    spark, tiny_limits, monkeypatch, bitmap_words
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_WORDS", bitmap_words)
    rng = random.Random(6)
    items = [words(rng, length) for length in (15, 24, 40, 60, 30, 5)]
    leaks = [items[0]] * 30 + [
        items[5],
        items[3][20:34],
        items[3][20:29],
        items[1] + words(rng, 300) + items[2],
    ]
    leaks += [
        [word if k % 6 else "changed" for k, word in enumerate(item)]
        for item in items[1:4]
    ]
    leaks += [
        [word for k, word in enumerate(items[2]) if k % 7],
        items[4][:15] + words(rng, 4) + items[4][15:],
    ]
    texts = [
        words(rng, rng.randrange(200)) + leak + words(rng, rng.randrange(50))
        for leak in leaks + [[]] * 30
    ]

    scores = [
        (d, i, smith_waterman(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [
        (d, i, score)
        for d, i, score in scores
        if score >= MatchConfig().needed_score(len(items[i]))
    ]
    docs = documents(
        spark, [(d, ", ".join(text).title()) for d, text in enumerate(texts)]
    )
    matches = find_contamination(
        docs, create_literal_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    ).collect()
    assert {d for d, _, _ in expected} == set(range(len(leaks))) - {32}
    assert_same_rows([row[:3] for row in matches], expected)
    assert all(
        texts[r.doc_id][r.start_word : r.end_word] == items[r.item_id]
        for r in matches
        if r.similarity == 1
    )


@pytest.mark.parametrize("sharers, large", [(9, True), (1000, False)])
def test_detects_passage_shared_by_many_items(spark, request, sharers, large):
    if large:
        request.getfixturevalue("tiny_limits")
    # The passage, its questions and the documents quoting them are synthetic.
    rng = random.Random(8)
    passage = words(rng, 30)
    items = [words(rng, k % 3) + passage + words(rng, 40) for k in range(sharers)]
    items += [items[0]] * 9
    texts = [
        words(rng, 5) + quote + words(rng, 5)
        for quote in (passage, items[1], passage[:6])
    ]

    scores = [
        (d, i, smith_waterman(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [
        (d, i, score)
        for d, i, score in scores
        if score >= MatchConfig().needed_score(len(items[i]))
    ]
    # A long document in another language shares no words with the items, making their words rare in the corpus.
    docs = documents(
        spark,
        [
            *enumerate(map(" ".join, texts)),
            (len(texts), random_text(rng, 20_000, "east")),
        ],
    )
    matches = find_contamination(
        docs, create_literal_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    )
    assert matches.count() == len(expected) == 2 * len(items)
    assert_same_rows(matches.select("doc_id", "item_id", "score"), expected)


def test_detects_copies_without_shared_trigrams(spark):
    # The item and its corrupted copies are synthetic.
    rng = random.Random(9)
    item = words(rng, 45)
    with_substitutions = [word if k % 3 else "changed" for k, word in enumerate(item)]
    with_deletions = [word for k, word in enumerate(item) if k % 3]
    with_insertions = [
        word for k in range(0, len(item), 2) for word in (*item[k : k + 2], "added")
    ]
    texts = [
        words(rng, 100, "east") + copy
        for copy in (with_substitutions, with_deletions, with_insertions)
    ]

    # A long document in another language makes the item's words rare in the corpus.
    docs = documents(
        spark,
        [
            *enumerate(map(" ".join, texts)),
            (len(texts), random_text(rng, 20_000, "east")),
        ],
    )
    matches = find_contamination(
        docs, create_literal_df(spark, [(1, " ".join(item))], ITEM_SCHEMA)
    )
    assert_same_rows(
        matches.select("doc_id", "score"),
        [(d, smith_waterman(item, text)) for d, text in enumerate(texts)],
    )


def test_handles_edge_case_rows(spark, odd_docs):
    rows = edge_case_rows()
    suffix = rows[11][1][-200:]
    items = [
        (1, rows[3][1]),
        (1, rows[3][1]),
        (None, rows[9][1]),
        (2, suffix),
        (3, rows[5][1]),
        (4, None),
        (5, "ka"),
    ]
    benchmark = create_literal_df(spark, items, ITEM_SCHEMA)
    leaked = [index in (3, 4, 5, 9, 11) for index in range(len(rows))]
    flags = flag_contaminated(odd_docs, benchmark).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_same_rows(
        flags,
        [(row[0], leak, int(leak)) for row, leak in zip(rows, leaked, strict=True)],
    )
    clean = drop_contaminated(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns
    assert_same_rows(
        clean.select(clean.columns[:4]),
        [row for row, leak in zip(rows, leaked, strict=True) if not leak],
    )


def test_handles_empty_corpus_or_benchmark(spark, no_docs):
    text = random_text(random.Random(7), 30)
    assert (
        flag_contaminated(
            no_docs, create_literal_df(spark, [(1, text)], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, text)]), create_literal_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
