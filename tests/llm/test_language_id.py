"""Tests for PPM code lengths against a reference coder, and for language identification on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fragmentkit.llm.kernels import ppm
from fragmentkit.llm.language_id import (
    identify_language,
    filter_known_languages,
    compute_text_code_lengths,
    train_language_models,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, random_text

TRAINING_ROWS = [
    (i, random_text(random.Random(i), 120, lang), lang)
    for i, lang in enumerate([*SYLLABLES] * 6)
]


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(documents(spark, TRAINING_ROWS))


@pytest.fixture(scope="module", params=[400, 1_000_000], ids=["joined", "broadcast"])
def either_models(spark, request):
    return train_language_models(
        documents(spark, TRAINING_ROWS), broadcast_leaves=request.param
    )


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def get_byte_contexts(sample: str) -> list[tuple[list[bytes], int]]:
        data = b"\xff" * order + sample.encode()
        return [
            ([data[pos - k : pos] for k in range(order, -1, -1)], data[pos])
            for pos in range(order, len(data))
        ]

    next_byte_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for sample in training_texts for pair in get_byte_contexts(sample)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    for contexts, byte in get_byte_contexts(text):
        excluded = set()
        for context in contexts:
            if candidates := {
                symbol: count
                for symbol, count in next_byte_counts[context].items()
                if symbol not in excluded
            }:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_coder(models, monkeypatch):
    monkeypatch.setattr(ppm, "SLAB", 37)
    texts = [
        "",
        "k",
        "QQ \x00\U0001f600",
        *(random_text(random.Random(99), 25, lang) for lang in SYLLABLES),
    ]
    samples = {
        lang: [text for _, text, label in TRAINING_ROWS if label == lang]
        for lang in models.trees
    }
    expected = [
        [
            reference_code_length(samples[lang], text, models.order)
            for lang in models.trees
        ]
        for text in texts
    ]
    assert np.allclose(
        compute_text_code_lengths(
            pa.array(texts), list(models.trees.values()), models.order
        ),
        expected,
    )


@pytest.mark.parametrize("context", [b" ka", b"zzk", b"???", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(models, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(
        -ppm.code_lengths(models.trees["north"], ngrams)
    ).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_texts(spark, either_models):
    held_out = [
        (i, random_text(random.Random(-i - 50), 6, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    predictions = identify_language(documents(spark, held_out), either_models).collect()
    assert len(predictions) == len(held_out) and all(
        row.lang_pred == row.lang for row in predictions
    )


@pytest.mark.parametrize(("order", "broadcast_leaves"), [(0, 1), (3, 400), (4, 30)])
def test_models_above_broadcast_threshold_match_reference_coder(
    spark, tiny_limits, order, broadcast_leaves
):
    large_models = train_language_models(
        documents(spark, TRAINING_ROWS), order, broadcast_leaves
    )
    assert {len(tree) for tree in large_models.trees.values()} == {1}
    texts = [
        "k",
        "ka " * 200,
        "QQ \x00\U0001f600",
        *(random_text(random.Random(99), 25, lang) for lang in SYLLABLES),
    ]
    samples = {
        lang: [text for _, text, label in TRAINING_ROWS if label == lang]
        for lang in sorted(SYLLABLES)
    }
    predictions = identify_language(
        documents(spark, list(enumerate(texts))), large_models
    ).collect()
    assert sorted(row.text for row in predictions) == sorted(texts)
    for row in predictions:
        bits = {
            lang: reference_code_length(lang_samples, row.text, order)
            for lang, lang_samples in samples.items()
        }
        min_bits = min(bits.values())
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.bits_per_byte == pytest.approx(min_bits / len(row.text.encode()))
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - lang_bits) for lang_bits in bits.values())
        )


@pytest.mark.parametrize("broadcast_leaves", [4, 1000])
def test_language_ties_are_broken_alphabetically(spark, broadcast_leaves):
    docs = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    predictions_df = identify_language(
        docs, train_language_models(docs, broadcast_leaves=broadcast_leaves)
    )
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        ("a", 0.5)
    }


def test_edge_case_rows(odd_docs, either_models):
    edge_case_models = train_language_models(
        odd_docs, broadcast_leaves=either_models.broadcast_leaves
    )
    for row in identify_language(odd_docs, edge_case_models).collect():
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred == (row.lang or row.lang_pred) != "und"
                and 0 < row.score <= 1
            )
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)
    filtered_df = filter_known_languages(odd_docs, either_models)
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df.select(filtered_df.columns[:4]),
        [edge_case_rows()[i] for i in (3, 4, 5, 6, 7, 8, 9, 11, 14)],
    )


def test_empty_input_or_empty_training_set(spark, no_docs, either_models):
    assert identify_language(no_docs, either_models).collect() == []
    (row,) = identify_language(
        documents(spark, [(1, "some text")]), train_language_models(no_docs)
    ).collect()
    assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)
