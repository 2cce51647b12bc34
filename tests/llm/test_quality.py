"""Tests for the document classifier and the hierarchical pooling of its scores by host and path."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fragmentkit.functions.literals import create_literal_df
from fragmentkit.llm.classifier import Classifier, train_classifier
from fragmentkit.llm.kernels.text_signals import features, count_term_frequencies
from fragmentkit.llm.kernels.words import split_words
from fragmentkit.llm.quality import estimate_priors, score_quality, parse_host_and_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text

LABEL_SCHEMA = "doc_id bigint, good int, rude int"


def test_classifier_learns_junk_and_single_keyword_from_bounded_sample(spark):
    rng, rows, labels = random.Random(9), [], []
    for doc_id in range(700):
        is_good = rng.random() < 0.7
        is_rude = rng.random() < 0.2
        # Simulate low-quality text by inserting symbols between words.
        text = random_text(rng, rng.randint(20, 200)).replace(
            " ", " " if is_good else "### "
        )
        rows.append((doc_id, text + " Grumbler!" * is_rude, None, f"site{doc_id % 5}"))
        labels.append((doc_id, int(is_good), int(is_rude)))
    docs = documents(spark, rows)
    classifier = train_classifier(
        docs,
        create_literal_df(spark, labels[:500], LABEL_SCHEMA),
        ["good", "rude"],
        max_rows=400,
    )
    scored_df = score_quality(docs, classifier, F.col("source"), F.col("lang"))
    assert_same_rows(
        scored_df.selectExpr(
            "doc_id", "int(good.posterior > 0.5)", "int(rude.posterior > 0.5)"
        ),
        labels,
    )


def test_method_of_moments_recovers_simulated_variances(spark):
    rng, path_stats = np.random.default_rng(1), []
    for host in range(600):
        host_rate = rng.normal(0.5, 0.1)
        for _ in range(rng.integers(1, 8)):
            values = rng.normal(rng.normal(host_rate, 0.05), 0.2, rng.integers(1, 30))
            path_stats.append(
                (0, host, float(len(values)), values.sum(), (values**2).sum())
            )
    stats_df = create_literal_df(
        spark, path_stats, "label int, host int, n double, total double, squares double"
    )
    prior = estimate_priors(stats_df)[0]
    assert (prior.rate, prior.host_strength, prior.path_strength) == pytest.approx(
        (0.5, 4, 16), rel=0.2
    )


def test_ambiguous_text_falls_back_to_path_then_host_then_corpus_prior(
    spark, tiny_limits
):
    _, (fine_term, junk_term), _ = count_term_frequencies(
        split_words(pa.array(["fine junk"])).hashes, np.arange(2)
    )
    vocabulary = np.sort([fine_term, junk_term])
    weights = np.zeros((features(pa.array([""]), vocabulary).shape[1] + 1, 1))
    weights[-3:-1, 0] = np.where(vocabulary == fine_term, 3, -3)

    pages = [("https://sparse.example/a/1", "junk")]
    for host, junk_paths in {
        "good": "",
        "also": "",
        "more": "",
        "mixed": "d",
        "bad": "abcd",
        "worse": "abcd",
    }.items():
        for path in "abcd":
            texts = [
                "junk" if (path in junk_paths) == (page < 27) else "fine"
                for page in range(30)
            ]
            pages += [
                (f"https://WWW.{host}.example/{path}/{page}?x=1", text)
                for page, text in enumerate(texts)
            ]
    prefixes = [
        prefix.replace("/", ".example/")
        for prefix in "good/a good/new mixed/d bad/new sparse/b new/a".split()
    ]
    pages += [(f"http://{prefix}/doubt", "doubtful") for prefix in prefixes]
    docs = create_literal_df(
        spark,
        [(i, *page) for i, page in enumerate(pages)],
        "doc_id bigint, url string, text string",
    )
    scored_df = score_quality(
        docs,
        Classifier(("good",), vocabulary, weights),
        *parse_host_and_path(F.col("url")),
    )

    posteriors = {
        f"{row.host}/{row.path}": row.good.posterior
        for row in scored_df.filter("good.evidence = 0.5").collect()
    }
    good_path, good_host, bad_path, bad_host, sparse_host, new_host = (
        posteriors[prefix] for prefix in prefixes
    )
    assert min(good_path, good_host) > 0.75 and max(bad_path, bad_host) < 0.3
    assert bad_host + 0.15 < sparse_host < new_host == pytest.approx(0.5, abs=0.01)


def test_edge_case_rows(spark, odd_docs):
    labels = [
        (4, 1, None),
        (4, 1, None),
        (5, 1, None),
        (5, 0, None),
        (8, 0, None),
        (1, 0, None),
    ]
    labels += [(None, 1, 1), (99, 1, 1)]
    classifier = train_classifier(
        odd_docs, create_literal_df(spark, labels, LABEL_SCHEMA), ["good", "rude"]
    )
    rows = score_quality(odd_docs, classifier, F.col("source"), F.col("lang")).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, source, lang) for doc_id, _, lang, source in edge_case_rows()],
    )
    assert all(0 <= value <= 1 for row in rows for value in row.good)
    assert all(row.rude.posterior == pytest.approx(0.5) for row in rows)
    assert len({row.good for row in rows if row.doc_id == 4}) == 1


def test_empty_input(spark, no_docs):
    classifier = train_classifier(
        no_docs, create_literal_df(spark, [], LABEL_SCHEMA), ["good"]
    )
    assert (
        score_quality(no_docs, classifier, F.col("source"), F.col("lang")).collect()
        == []
    )
