"""Named Parquet tables in a single directory, with atomic commits.

Spark's overwrite mode clears a directory before writing, and its append mode can leave partial output. Here each
write goes to a new directory and becomes visible only once a version file references it, or its active parts:

    <warehouse>/<table>/_write=<id>/fragment=3/part-....parquet
    <warehouse>/_versions/0000000007.json

A failed run therefore leaves the previous version readable, and a table, its quarantine table and the job's progress
are committed together. Files are never deleted. A warehouse supports concurrent readers, but only one `Warehouse`
instance may write.
"""

import copy
import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from threading import Lock
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fragmentkit.errors import ConcurrentWriteError
from fragmentkit.functions.literals import create_literal_df
from fragmentkit.functions.text import quoted
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.sources.locations import Location, escape_glob

# File metadata columns: the path within the table directory, the file size, and the row's index in the file.
FILE = "_file"
FILE_BYTES = "_file_bytes"
FILE_ROW = "_file_row"
_WRITE, _BUCKET = "_write", "_bucket"


class Bucketing(NamedTuple):
    """Bucketing spec: each write is hash-partitioned on `keys` into up to `count` directories and sorted by `keys`."""

    keys: list[str]
    count: int

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*map(quoted, self.keys)), F.lit(self.count))


def rejected(table: str) -> str:
    """Return the name of the quarantine table for input rejected from `table`."""
    return f"{table}_rejected"


def load_log_table(table: str) -> str:
    """Return the name of the table that logs the load status of each input file for `table`."""
    return f"{table}_load_log"


def metadata_table(table: str) -> str:
    """Return the name of the fragment metadata table for `table`."""
    return f"{table}_metadata"


class Warehouse:
    """A transactional store for the tables under `path`.

    Tables not in the warehouse are resolved read-only: first as `<inputs>/<name>.parquet`, using the schema from
    `schemas` if present, and then in the Spark catalog. Appending to an input table first copies it into the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inputs: str | None = None,
        schemas: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._inputs = inputs
        self._schemas = schemas or {}
        self._versions = Location(spark, f"{self.path}/_versions")
        self._published: dict[str, Any] = {"version": 0, "tables": {}, "progress": {}}
        self._draft: ContextVar[dict[str, Any] | None] = ContextVar(
            "draft", default=None
        )
        self._writing = Lock()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically, or discard them if it raises.

        Uncommitted changes are visible only inside the block, so they can be validated before the commit. Nested
        transactions, including those started through `run_concurrently`, join the outer one. Transactions on other
        threads, such as other streams, block until this one ends.
        """
        if self._draft.get():
            yield
            return
        with self._writing:
            draft = copy.deepcopy(self._state())
            token = self._draft.set(draft)
            try:
                yield
            finally:
                self._draft.reset(token)
            draft["version"] += 1
            if not self._versions.publish_text(
                _version_file_name(draft["version"]), json.dumps(draft)
            ):
                raise ConcurrentWriteError(f"{self.path} was changed by another writer")
            self._published = draft

    def tables(self) -> list[str]:
        return sorted(self._state()["tables"])

    def has(self, name: str) -> bool:
        return name in self._state()["tables"]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the returned DataFrame."""
        if self.has(name):
            return self.read_buckets(name, None)
        if self._is_input(name):
            return self.spark.read.load(
                f"{self._inputs}/{name}.parquet", "parquet", self._schemas.get(name)
            )
        if self.spark.catalog.tableExists(name):
            return self.spark.table(name)
        raise LookupError(f"there is no table named {name!r}")

    def read_buckets(self, name: str, buckets: Sequence[int] | None) -> DataFrame:
        """Read the given buckets of a table, or all of them if None. Other buckets are pruned before file listing."""
        return self.read_with_files(name, buckets).drop(FILE, FILE_BYTES, FILE_ROW)

    def read_with_files(
        self, name: str, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a table with the file metadata columns `FILE`, `FILE_BYTES` and `FILE_ROW`."""
        entry = self._state()["tables"][name]
        schema = StructType.fromJson(entry["schema"])
        writes = (
            entry["writes"]
            if buckets is None
            else _filter_writes_by_bucket(entry["writes"], buckets, True)
        )
        if not writes:
            output_schema = (
                schema.add(FILE, "string").add(FILE_BYTES, "long").add(FILE_ROW, "long")
            )
            return create_literal_df(self.spark, [], output_schema)
        columns = [quoted(column) for column in schema.names]
        paths = [
            f"{self._folder(name, write_id)}/{part}"
            for write_id, parts in writes.items()
            for part in parts
        ]
        reader = self.spark.read.schema(schema.add(_WRITE, "string")).option(
            "basePath", f"{self.path}/{name}"
        )
        return reader.parquet(*map(escape_glob, paths)).selectExpr(
            *columns,
            f"substring_index(_metadata.file_path, '/{_WRITE}=', -1) AS {FILE}",
            f"_metadata.file_size AS {FILE_BYTES}",
            f"_metadata.row_index AS {FILE_ROW}",
        )

    def bucketing(self, name: str) -> Bucketing | None:
        spec = self._state()["tables"][name]["bucketing"]
        return spec and Bucketing(*spec)

    def ensure(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        with self.transaction():
            self._state()["tables"].setdefault(
                name, _empty_table_entry(name, schema, partition_by)
            )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        bucketing: Bucketing | None = None,
    ) -> None:
        """Create or overwrite a table with `df`."""
        entry = _empty_table_entry(name, df.schema, partition_by) | {
            "bucketing": bucketing
        }
        self._add_folder(name, entry, df)
        with self.transaction():
            self._state()["tables"][name] = entry

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append `df` to a table, creating it if needed. Schemas are merged, and missing columns read as null."""
        with self.transaction():
            if not self.has(name) and self._is_input(name):
                self.replace(name, self.read(name), partition_by)
            self.ensure(name, df.schema, partition_by)
            self._add_folder(name, self._state()["tables"][name], df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently in a single transaction."""
        with self.transaction():
            run_concurrently(
                self.spark,
                *(partial(self.replace, name, df) for name, df in tables.items()),
            )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently in a single transaction."""
        with self.transaction():
            run_concurrently(
                self.spark,
                *(partial(self.append, name, df) for name, df in tables.items()),
            )

    def swap_buckets(
        self, name: str, buckets: Sequence[int] | None, df: DataFrame
    ) -> None:
        """Replace the given buckets of a table, or all of them if None, with `df`."""
        with self.transaction():
            entry = self._state()["tables"][name]
            entry["writes"] = (
                {}
                if buckets is None
                else _filter_writes_by_bucket(entry["writes"], buckets, False)
            )
            self._add_folder(name, entry, df)

    def swap_files(
        self,
        name: str,
        removed_files: DataFrame,
        retained_files: DataFrame,
        df: DataFrame,
    ) -> None:
        """Replace a table's `removed_files` with `df`. `retained_files` holds the `FILE` of every other file.

        A write with no remaining files is dropped entirely. Only partially replaced writes list their files by name.
        """
        write_id_col = F.substring_index(FILE, "/", 1).alias("write_id")
        retained_parts = retained_files.select(
            write_id_col, F.regexp_replace(FILE, "^[^/]*/", "").alias("part")
        )
        affected_writes = (
            removed_files.select(write_id_col)
            .distinct()
            .join(retained_parts, "write_id", "left")
        )
        parts_by_write = affected_writes.groupBy("write_id").agg(F.collect_list("part"))
        with self.transaction():
            entry = self._state()["tables"][name]
            remaining = {
                write_id: list(map(unquote, parts))
                for write_id, parts in parts_by_write.collect()
            }
            entry["writes"] = {
                write_id: parts
                for write_id, parts in (entry["writes"] | remaining).items()
                if parts
            }
            self._add_folder(name, entry, df)

    def compact(self, name: str, bucketing: Bucketing | None = None) -> None:
        """Rewrite a whole table to compact the small files left by appends, optionally with a new `bucketing`."""
        with self.transaction():
            partition_by, bucketing = self._state()["tables"][name][
                "partition_by"
            ], bucketing or self.bucketing(name)
            df = (
                self.read(name)
                if bucketing
                else self.read(name).hint("rebalance", *filter(None, [partition_by]))
            )
            self.replace(name, df, partition_by, bucketing)

    def drop(self, name: str) -> None:
        """Drop a table if it exists. Its data files are retained for in-flight readers."""
        with self.transaction():
            self._state()["tables"].pop(name, None)

    def progress(self, job: str) -> Any:
        """Return the last value stored by `record_progress` for a job, or None."""
        return self._state()["progress"].get(job)

    def record_progress(self, job: str, value: Any) -> None:
        """Store a job's progress as a JSON value. In a transaction, it commits atomically with the other changes."""
        with self.transaction():
            self._state()["progress"][job] = value

    def _add_folder(self, name: str, entry: dict[str, Any], df: DataFrame) -> None:
        schema = _widen_schema(
            StructType.fromJson(entry["schema"]), df.schema.toNullable()
        )
        write_id, parts = uuid.uuid4().hex, [""]
        folder = self._folder(name, write_id)
        columns = list(filter(None, [entry["partition_by"]]))
        if entry["bucketing"]:
            bucketing = Bucketing(*entry["bucketing"])
            columns = [_BUCKET, *columns]
            df = df.withColumn(_BUCKET, bucketing.bucket()).hint("rebalance", _BUCKET)
            df.sortWithinPartitions(
                *map(quoted, columns + bucketing.keys)
            ).write.parquet(folder, partitionBy=columns)
            parts = Location(self.spark, folder).names(f"{_BUCKET}=*")
        else:
            df.write.parquet(folder, partitionBy=columns)
        if parts:
            entry["writes"][write_id] = parts
        entry["schema"] = schema.jsonValue()

    def _folder(self, name: str, write_id: str) -> str:
        return f"{self.path}/{name}/{_WRITE}={write_id}"

    def _is_input(self, name: str) -> bool:
        return bool(self._inputs) and Location(self.spark, self._inputs).has(
            f"{name}.parquet"
        )

    def _state(self) -> dict[str, Any]:
        if draft := self._draft.get():
            return draft
        state = self._published
        latest_version, step = state["version"], 1
        while step:
            if self._versions.has(_version_file_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != state["version"]:
            state = self._published = json.loads(
                self._versions.read_text(_version_file_name(latest_version))
            )
        return state


def _empty_table_entry(
    name: str, schema: StructType, partition_by: str | None
) -> dict[str, Any]:
    if not re.fullmatch(r"[A-Za-z]\w*", name):
        raise ValueError(
            f"a table name is a letter followed by letters, digits or _, got {name!r}"
        )
    return {
        "schema": schema.toNullable().jsonValue(),
        "partition_by": partition_by,
        "bucketing": None,
        "writes": {},
    }


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _filter_writes_by_bucket(
    writes: dict[str, list[str]], buckets: Sequence[int], include: bool
) -> dict[str, list[str]]:
    """Return the parts of each write that are in `buckets`, or those that are not if `include` is False."""
    bucket_dirs = {f"{_BUCKET}={bucket}" for bucket in buckets}
    filtered = {
        write_id: [p for p in parts if (p.split("/")[0] in bucket_dirs) == include]
        for write_id, parts in writes.items()
    }
    return {write_id: parts for write_id, parts in filtered.items() if parts}


def _widen_schema(existing: StructType, incoming: StructType) -> StructType:
    for field in incoming:
        if field.name not in existing.names:
            existing.add(field)
        elif existing[field.name].dataType != field.dataType:
            raise TypeError(
                f"cannot add {field.simpleString()} to {existing[field.name].simpleString()}"
            )
    return existing
