"""Tests for the line-level edit distance join against a reference Levenshtein implementation."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fragmentkit.llm import line_dedup
from fragmentkit.llm.kernels.arrays import counts_to_offsets
from fragmentkit.llm.kernels.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    EditThreshold,
    build_bigram_sketches,
    is_within_edit_distance,
)
from fragmentkit.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    brute_force_components,
    documents,
    edge_case_rows,
    random_text,
)


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé\U0001f600"
) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@settings(max_examples=1000, deadline=None)
@given(st.text("ab", max_size=14), st.text("ab", max_size=14), st.integers(0, 6))
def test_banded_edit_distance_matches_levenshtein(a, b, max_distance):
    assert is_within_edit_distance(a, b, max_distance) == (
        levenshtein(a, b) <= max_distance
    )


def test_candidate_filters_have_no_false_negatives():
    rng = random.Random(4)
    for _ in range(500):
        threshold = EditThreshold(rng.randint(1, 4), rng.randint(2, 6))
        a = "".join(rng.choices("abcdefgh", k=rng.randint(8, 30)))
        b = apply_random_edits(rng, a, rng.randint(1, 4))
        distance = levenshtein(a, b)
        lengths = np.array([len(a), len(b)])
        assert threshold.matches(a, b) == (distance <= threshold.edits(lengths.min()))
        code_points = np.array([ord(c) for c in a + b], np.uint32)
        offsets = counts_to_offsets(lengths)
        sketch_a, sketch_b = build_bigram_sketches(
            code_points, offsets[:-1], lengths
        ).view(np.uint64)
        assert (
            np.bitwise_count(sketch_a ^ sketch_b).sum()
            <= SKETCH_BITS_PER_EDIT * distance
        )
        if a != b and threshold.matches(a, b):
            keys, line_ids, is_indexed = threshold.segment_keys(code_points, offsets)
            assert any(
                set(keys[is_indexed & (line_ids == side)]) & set(keys[line_ids != side])
                for side in (0, 1)
            )


def test_keeps_only_first_line_of_each_cluster(spark, tiny_limits, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_BYTES", 600)
    rng, threshold = random.Random(5), EditThreshold()
    originals = [random_text(rng, 30)[:length] for length in (12, 20, 39, 41, 59, 62)]
    texts = [
        [
            apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
            for _ in range(4)
        ]
        for _ in range(30)
    ]
    texts += [["", f"  {originals[0]}\r", " ", "fresh", "fresh", ""]]

    positions = [
        (d, n)
        for d, text in enumerate(texts)
        for n, line in enumerate(text)
        if line.strip()
    ]
    lines = [texts[d][n].strip() for d, n in positions]

    def is_match(a: int, b: int) -> bool:
        min_len, max_len = sorted((len(lines[a]), len(lines[b])))
        return max_len - min_len <= 3 and levenshtein(
            lines[a], lines[b]
        ) <= threshold.edits(min_len)

    duplicates = {
        positions[index]
        for index, label in enumerate(brute_force_components(len(lines), is_match))
        if label != index
    }
    expected = []
    for d, text in enumerate(texts):
        removed = [n for n in range(len(text)) if (d, n) in duplicates]
        expected.append(
            (
                d,
                "\n".join(line for n, line in enumerate(text) if n not in removed),
                removed,
            )
        )
    docs = documents(spark, [(d, "\n".join(text)) for d, text in enumerate(texts)])
    assert_same_rows(
        remove_repeated_lines(docs).select("doc_id", "text", "removed_lines"), expected
    )


def test_edge_case_rows(odd_docs):
    deduped_df = remove_repeated_lines(odd_docs)
    # Only the duplicate with a null ID has its line removed; the repeated row counts as the same document.
    expected = [
        (row[0], "", [0]) if i == 7 else (*row[:2], [])
        for i, row in enumerate(edge_case_rows())
    ]
    assert deduped_df.columns == [*odd_docs.columns, "removed_lines"]
    assert_same_rows(deduped_df.select("doc_id", "text", "removed_lines"), expected)


def test_empty_input(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []
