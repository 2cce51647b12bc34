"""Small synthetic test corpora, with text generated from random syllables."""

import random
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.functions.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "north": "ka ki ko ku ra ri ro ta ti to na ni mu".split(),
    "south": "bel don fés gua llo mén pez que sol vía".split(),
    "east": "жи за ко ле ми но пу ры са ту".split(),
}
# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "block bucket cell copies count digest doc document key kept lane line lot node rank row score shard size slot "
    "target taken weight"
).split()


def words(rng: random.Random, count: int, lang: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    return " ".join(words(rng, num_words, lang))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    return create_literal_df(
        spark, [(*row, *[None] * (4 - len(row))) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("own").alias(name) for name in [*CLASHING_NAMES, "odd.name"])
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    rng = random.Random(0)
    duplicate_row_text = random_text(rng, 60)
    shared_text = random_text(rng, 60, "south")
    return [
        (1, None, "north", "a"),
        (2, "", "north", "a"),
        (3, " \n\t\n", None, None),
        (4, duplicate_row_text, "north", "b"),
        (4, duplicate_row_text, "north", "b"),
        (5, random_text(rng, 50), "north", "b"),
        (5, random_text(rng, 50, "south"), "south", None),
        (None, shared_text, "south", "a"),
        (6, shared_text, "south", "c"),
        (None, random_text(rng, 40), None, "c"),
        (None, None, None, None),
        (7, random_text(rng, 150_000), "north", "a"),
        (8, "x" * 300_000, None, "b"),
        (-(2**63), "12345 !!! \x00 \U0001f600", None, ""),
        (2**63 - 1, random_text(rng, 30, "east"), "east", "é"),
    ]


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest index in its connected component, by checking all pairs."""
    labels = list(range(num_nodes))
    for a, b in combinations(range(num_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
