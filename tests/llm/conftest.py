"""Fixtures for the corpus operators."""

import pytest

from fragmentkit.llm import documents, exchange, linking
from fragmentkit.llm.kernels import arrays
from fragmentkit.operators import joins
from fragmentkit.session import overridden
from tests.helpers import NO_BROADCAST
from tests.llm import corpora


@pytest.fixture
def odd_docs(spark):
    return corpora.with_clashing_columns(
        corpora.documents(spark, corpora.edge_case_rows())
    )


@pytest.fixture
def no_docs(spark):
    return corpora.documents(spark, [])


@pytest.fixture
def tiny_limits(spark, monkeypatch):
    """Lower thresholds to force the large-corpus code paths: multi-stage shuffles, tiled joins and no broadcasts."""
    monkeypatch.setattr(arrays, "SLICE_BYTES", 5000)
    monkeypatch.setattr(exchange, "FAN_OUT", 6)
    monkeypatch.setattr(exchange, "GROUP_KEYS", 500)
    monkeypatch.setattr(linking, "TILE_SIDE", 4)
    monkeypatch.setattr(linking, "SCREENED_PAIRS", 50)
    monkeypatch.setattr(documents, "CROWD_ROWS", 50)
    monkeypatch.setattr(joins, "SAMPLE_STEP", 1)
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 20)
    with overridden(
        spark, NO_BROADCAST | {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        yield
