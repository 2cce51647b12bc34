"""Build training shards from raw documents: language filtering, near-deduplication, decontamination, mixing, sharding.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fragmentkit.llm.decontamination import drop_contaminated
from fragmentkit.llm.language_id import filter_known_languages, train_language_models
from fragmentkit.llm.mixing import cyclic_weights, mix_documents
from fragmentkit.llm.near_dedup import drop_near_duplicates
from fragmentkit.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from fragmentkit.llm.sharding import assign_shards
from fragmentkit.llm.staging import stage_result


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language ID models on the document labels and drop documents that match no known language."""
    return filter_known_languages(docs, train_language_models(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the word count."""
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, spreading out copies of the same document."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
