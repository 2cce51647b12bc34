"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fragmentkit.functions.literals import create_literal_df
from fragmentkit.llm import queries
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import edge_case_rows
from tests.llm.test_decontamination import ITEM_SCHEMA
from tests.llm.test_mixing import expected_targets
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.plan_log import UNSCALABLE_OPERATORS


@pytest.fixture(autouse=True)
def scalable_plans(plan_log):
    with plan_log.watch() as operators:
        yield
    assert not operators & UNSCALABLE_OPERATORS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(folder):
    columns = ["doc_id", "text", "lang", "source"]
    return collect_rows(pq.read_table(f"{folder}/documents.parquet", columns=columns))


@pytest.fixture(scope="module")
def leaked(folder, docs):
    """Return the IDs of documents that share a word 13-gram with a benchmark item."""

    def extract_ngrams(text: str) -> set:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return {tuple(tokens[k : k + 13]) for k in range(len(tokens) - 12)}

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    return {
        doc_id for doc_id, text, *_ in docs if extract_ngrams(text) & benchmark_ngrams
    }


def test_exact_copies(spark, folder):
    assert_matches_sql(
        queries.exact_copies(spark, folder), queries.EXACT_COPIES_SQL, folder
    )


def test_document_quality_on_held_out_labels(spark, folder, tmp_path):
    labels = pq.read_table(f"{folder}/labels.parquet")
    pq.write_table(labels[100:], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    predictions = dict(
        queries.document_quality(spark, str(tmp_path))
        .select("doc_id", "keep")
        .collect()
    )
    assert (
        sum(
            predictions[row["doc_id"]] == (row["quality"] > row["toxic"])
            for row in labels[:100].to_pylist()
        )
        >= 90
    )


def test_repeated_passages(spark, folder, docs):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(removed_spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, removed_spans, deduped_text in brute_force_dedup(docs, 100)
    ]
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_benchmark_leaks(spark, folder, docs, leaked):
    flags_df = queries.benchmark_leaks(spark, folder).select("doc_id", "contaminated")
    assert leaked
    assert_same_rows(flags_df, [(doc_id, doc_id in leaked) for doc_id, *_ in docs])


def test_document_shards(spark, folder, docs):
    rows = queries.document_shards(spark, folder).collect()
    assert_balanced_and_contiguous(rows, 16)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text, *_ in docs
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)


def test_repeated_lines(spark, folder, docs):
    rows = queries.repeated_lines(spark, folder).collect()
    line_counts = Counter(
        line.strip() for row in rows for line in row.text.split("\n") if line.strip()
    )
    distinct = {line.strip() for _, text, *_ in docs for line in text.split("\n")}
    assert (
        len(rows) == len(docs)
        and set(line_counts.values()) == {1}
        and 0.98 * len(distinct) < len(line_counts) < len(distinct)
    )


def test_source_mix(spark, folder, docs):
    source_by_id = {row[0]: row[3] for row in docs}
    sizes = Counter()
    sampled_sizes = Counter()
    for row in queries.source_mix(spark, folder).collect():
        assert row.taken <= 3 * row.size
        sizes[source_by_id[row.doc_id]] += row.size
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
    assert sampled_sizes == pytest.approx(expected_targets(sizes), rel=0.02)


def test_document_languages(spark, folder, docs):
    lang_by_id = {row[0]: row[2] for row in docs}
    held_out = queries.document_languages(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in lang_by_id if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        row.lang_pred == lang_by_id[row.doc_id] for row in held_out
    ) >= 0.97 * len(held_out)


def test_each_pipeline_stage_produces_expected_output(
    spark, folder, docs, leaked, tmp_path
):
    df = queries.read_table(spark, folder, "documents")
    outputs = {}
    input_dtypes = df.dtypes
    for stage, transform in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        transform(spark, df, folder).write.parquet(str(tmp_path / stage))
        df = spark.read.parquet(str(tmp_path / stage))
        outputs[stage] = df.collect()
    id_counts = {
        stage: Counter(row.doc_id for row in rows) for stage, rows in outputs.items()
    }

    assert len(id_counts["language_id"]) >= 0.99 * len(docs)
    assert (
        len({row.text for row in outputs["near_dedup"]})
        == len(outputs["near_dedup"])
        < len({row[1] for row in docs})
    )
    assert set(id_counts["decontamination"]) == set(id_counts["near_dedup"]) - leaked
    assert set(id_counts["mixing"]) < set(id_counts["decontamination"]) and max(
        id_counts["mixing"].values()
    ) in (2, 3)
    assert id_counts["sharding"] == id_counts["mixing"]
    assert_balanced_and_contiguous(outputs["sharding"], 16)


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, request, tmp_path, table
):
    source_df = request.getfixturevalue(table)
    edge_cases = edge_case_rows()
    source_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_literal_df(spark, [(1, edge_cases[5][1])], ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    rows = result_df.collect()
    assert set(result_df.columns) == {*source_df.columns, "shard", "slot"}
    assert_balanced_and_contiguous(rows, 16)
    expected = (
        {edge_cases[i] for i in (3, 6, 8, 9, 11, 14)} if table == "odd_docs" else set()
    )
    assert {tuple(row[:4]) for row in rows} == expected
