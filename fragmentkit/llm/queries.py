"""Predefined queries that run each operator on a directory of Parquet tables, some with equivalent DuckDB SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.llm.classifier import train_classifier
from fragmentkit.llm.decontamination import flag_contaminated
from fragmentkit.llm.documents import doc_id, lower_hex, raw_text
from fragmentkit.llm.exact_dedup import find_exact_duplicates
from fragmentkit.llm.language_id import identify_language, train_language_models
from fragmentkit.llm.line_dedup import remove_repeated_lines
from fragmentkit.llm.mixing import cyclic_weights, sample_copy_counts, word_count
from fragmentkit.llm.near_dedup import find_near_duplicates
from fragmentkit.llm.quality import score_quality
from fragmentkit.llm.sharding import assign_shards
from fragmentkit.llm.substring_dedup import remove_repeated_passages

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest document with identical text, which is the one deduplication keeps."""
    flagged = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return flagged.withColumn("text_sha256", lower_hex(F.col("digest"))).drop("digest")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents and set `keep` for those that are likely high quality and unlikely to be toxic.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    docs = read_table(spark, data_dir, "documents")
    classifier = train_classifier(
        docs, read_table(spark, data_dir, "labels"), ["quality", "toxic"]
    )
    return score_quality(docs, classifier, F.col("source"), F.col("lang")).selectExpr(
        "doc_id",
        "quality.posterior >= 0.5 AND toxic.posterior <= 0.5 AS keep",
        "quality.posterior AS quality",
        "toxic.posterior AS toxicity",
        "quality.evidence AS text_quality",
        "quality.host_rate AS host_quality",
        "quality.path_rate AS path_quality",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, weighted Jaccard similarity >= 0.8)."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return per-document removal counts and a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and locate the closest match."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count, so `grown_shard` is always null."""
    size = (F.octet_length(raw_text()).cast("bigint") + 1).alias("size")
    checksum = F.crc32(raw_text().cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select(doc_id(), size, checksum)
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line, either exactly or within an edit distance of up to three."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, cycling through source weights 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select(doc_id(), "source", word_count().alias("size"))
    sampled = sample_copy_counts(
        doc_sizes, cyclic_weights(docs, SOURCE_WEIGHTS), F.col("size")
    )
    return sampled.selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A quarter of the documents are marked `held_out` and not used to train."""
    held_out = F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = read_table(spark, data_dir, "documents").select(
        doc_id(), held_out.alias("held_out"), "text", "lang"
    )
    models = train_language_models(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), models).drop("text")
