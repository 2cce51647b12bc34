"""Intermediate results, stored in a shared scratch directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fragmentkit.session import is_local
from fragmentkit.sources.locations import Location

# Directories of the active scratch scopes, innermost last.
_scopes: ContextVar[tuple[str, ...]] = ContextVar("scopes", default=())


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="fragmentkit-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scoped_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing `scratch_scope`, if any, exits."""
    scopes = _scopes.get()
    return (
        f"{scopes[-1]}/{uuid.uuid4().hex}"
        if scopes
        else new_unique_path(spark, "scratch")
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block on exit.

    Each scope has its own directory. DataFrames that depend on these tables must not be used after the block.
    """
    scope_dir = new_unique_path(spark, "scratch")
    token = _scopes.set((*_scopes.get(), scope_dir))
    try:
        yield
    finally:
        _scopes.reset(token)
        location = Location(spark, scope_dir)
        location.file_system.delete(location.hadoop_path, True)


@contextmanager
def outliving_scope() -> Iterator[None]:
    """Exclude the intermediate tables written inside the block from the innermost `scratch_scope`'s cleanup."""
    token = _scopes.set(_scopes.get()[:-1])
    try:
        yield
    finally:
        _scopes.reset(token)


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `rows` to a Parquet table with the given writer `options` and return a scan of it.

    The scan supports column pruning and has a known size, so downstream joins broadcast it only if it is small.
    """
    return _write_and_read_back(rows, new_scoped_path(rows.sparkSession), options)


def materialize_result(
    spark: SparkSession,
    build_result: Callable[[], DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the DataFrame returned by `build_result`, then delete its intermediate tables."""
    path = new_scoped_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(build_result(), path, options)


def materialize_partitions(
    rows: DataFrame, partition_column: str, values: Sequence[int]
) -> list[DataFrame]:
    """Materialize `rows` in one job and return a DataFrame per partition value. All `values` must occur in `rows`."""
    if not values:
        return []
    path = new_scoped_path(rows.sparkSession)
    rows.write.partitionBy(partition_column).parquet(path)
    reader = rows.sparkSession.read.schema(rows.drop(partition_column).schema)
    return [reader.parquet(f"{path}/{partition_column}={value}") for value in values]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving the partitioning and the row order within each partition."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(
    rows: DataFrame, path: str, options: Mapping[str, str] | None
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
