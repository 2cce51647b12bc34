"""Tests for every named query against sample, edge-case and empty tables.

Each query is compared with its reference SQL if it has any, and otherwise validated by its check in `open_results`.
"""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

import fragmentkit.queries
from fragmentkit.operators import joins
from tests import open_results
from tests.awkward_tables import write_awkward_tables, write_empty_tables
from tests.comparing import assert_same_rows, connect
from tests.helpers import NO_BROADCAST
from tests.plan_log import UNSCALABLE_OPERATORS

# Edge-case tables also run with stress settings: large-table query plans, multiple scan tasks and a large UTC offset.
STRESS_CONFIG = NO_BROADCAST | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def find_queries() -> dict:
    queries = {}
    for info in pkgutil.iter_modules(
        fragmentkit.queries.__path__, "fragmentkit.queries."
    ):
        module = importlib.import_module(info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_candidate = (
                function.__module__ == info.name
                and not info.name.endswith(".inputs")
                and name[0] != "_"
            )
            if is_candidate and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function, getattr(module, f"{name.upper()}_SQL", None)
    return queries


QUERIES = find_queries()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, plan_log, data_root, tmp_path_factory):
    """Run the selected queries in a thread pool and yield the dataset name, its directory and a future per query."""
    dataset, data_dir = request.param, Path(data_root) / "sf0.01"
    if dataset != "sample":
        sample_dir, data_dir = data_dir, tmp_path_factory.mktemp(dataset)
        (write_awkward_tables if dataset == "awkward" else write_empty_tables)(
            data_dir, sample_dir
        )

    def run_query(name):
        session = spark.newSession()
        for key, value in STRESS_CONFIG.items() if dataset == "awkward" else ():
            session.conf.set(key, value)
        with plan_log.watch() as operators:
            return operators, QUERIES[name][0](session, str(data_dir)).toArrow()

    params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch:
        if dataset == "awkward":
            # Treat every key with more than a few rows as a hot key, so all joins are split into tiles.
            patch.setattr(joins, "SAMPLE_STEP", 1)
            patch.setattr(joins, "ROWS_PER_TILE", 4)
        pool = ThreadPoolExecutor(4)
        yield dataset, data_dir, {
            p["name"]: pool.submit(run_query, p["name"])
            for p in params
            if p["runs"] == dataset
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, runs):
    dataset, data_dir, futures = runs
    operators, result = futures[name].result()
    assert operators and not operators & UNSCALABLE_OPERATORS
    with connect(data_dir) as conn:
        if sql := QUERIES[name][1]:
            expected = pa.table(conn.sql(sql))
            assert result.column_names == expected.column_names
            assert_same_rows(result, expected)
        else:
            conn.register("result", result)
            getattr(open_results, f"check_{name}")(conn)
        if dataset == "sample":
            assert result.num_rows > 0
            getattr(open_results, f"accuracy_of_{name}", lambda _: None)(conn)
