"""Strict parsing of JSON files of any size that wrap a records array in an object: `{"<key>": [{...}, ...]}`.

Spark's JSON reader would partially load a corrupt file and let one field's type mismatch affect other fields. Files
therefore go through its variant parser, which is fast but limits size and nesting depth. Files that it rejects, or that
are too large to hold in memory, fall back to a streaming Python parser. Only the fallback can declare a file unreadable.
"""

import io
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fragmentkit.plans.scratch import cached
from fragmentkit.sources.json_stream import JsonStream
from fragmentkit.sources.task_files import open_for_reading
from fragmentkit.sources.text import LOADED, UNREAD_PATH

NO_RECORDS_ARRAY = "no_records_array"
UNREADABLE = "unreadable"
# Files above this size are always parsed incrementally and, where possible, also read incrementally.
WHOLE_FILE_BYTES = 8 << 20
RECORDS_PER_BATCH = 1000


@dataclass(frozen=True)
class Envelope:
    """The `key` of the records array, and the converters that make both parsers produce the same record.

    Spark casts each object to `variant_type` and applies `from_variant`; Python applies `from_object`.
    """

    key: str
    variant_type: str
    from_variant: Callable[[Column], Column]
    from_object: Callable[[dict[str, Any]], Any]


@contextmanager
def parsed_files(files: DataFrame, envelope: Envelope) -> Iterator[DataFrame]:
    """Explode the array in each `body` into rows, cached within the context. A file with no elements gets one row.

    Adds `status`, `record_no` (zero-based) and `record`, which is null unless the element is an object. `body` is kept
    only for files that cannot be loaded. If `UNREAD_PATH` is set, the file is read from that path instead.
    """
    with cached(_parse_whole_files(files, envelope)) as fast_path_df:
        needs_fallback = F.col("status") == UNREADABLE
        with cached(
            _parse_by_record(fast_path_df.where(needs_fallback), envelope)
        ) as fallback_df:
            yield fast_path_df.where(~needs_fallback).union(fallback_df).drop(
                UNREAD_PATH
            )


def _parse_whole_files(files: DataFrame, envelope: Envelope) -> DataFrame:
    # The parser stops after the first value, so detect trailing content with a random sentinel that input cannot forge.
    sentinel = uuid.uuid4().hex
    wrapped = F.when(
        F.octet_length("body") <= WHOLE_FILE_BYTES,
        F.concat(F.lit("["), "body", F.lit(f',"{sentinel}"]')),
    )
    parsed_df = files.withColumn("_json", F.try_parse_json(wrapped))
    is_json = F.try_variant_get("_json", "$[1]", "string") == sentinel
    elements = F.try_variant_get(
        "_json", f"$[0].{envelope.key}", f"array<{envelope.variant_type}>"
    )
    extracted_df = parsed_df.withColumns(
        {"_is_json": is_json, "_elements": F.when(is_json, elements)}
    )
    has_array = F.col("_elements").isNotNull()
    status = (
        F.when(has_array, LOADED)
        .when(F.col("_is_json"), NO_RECORDS_ARRAY)
        .otherwise(UNREADABLE)
    )
    status_df = extracted_df.withColumns(
        {"status": status, "body": F.when(~has_array, F.col("body"))}
    )
    rows_df = status_df.select(
        *files.columns,
        "status",
        F.posexplode_outer("_elements").alias("record_no", "record"),
    )
    return rows_df.withColumn("record", envelope.from_variant(F.col("record")))


def _parse_by_record(failed_df: DataFrame, envelope: Envelope) -> DataFrame:
    schema = failed_df.schema.toNullable()
    key = envelope.key
    from_object = envelope.from_object
    arrow_schema = to_arrow_schema(schema)

    def parse_file(file: dict[str, Any]) -> Iterator[dict[str, Any]]:
        with _open(file) as source:
            status, member_index = _validate_file(JsonStream(source), key)
        if status != LOADED:
            yield file | {"status": status}
            return
        base_row = file | {"status": LOADED, "body": None}
        record_no = None
        with _open(file) as source:
            for record_no, element in enumerate(
                _elements(JsonStream(source), member_index)
            ):
                record = from_object(element) if isinstance(element, dict) else None
                yield base_row | {"record_no": record_no, "record": record}
        if record_no is None:
            yield base_row

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in parse_file(file)
        )
        while chunk := list(islice(rows, RECORDS_PER_BATCH)):
            yield from pa.Table.from_pylist(chunk, arrow_schema).to_batches()

    return (
        failed_df.drop("record")
        .withColumn("body", F.make_valid_utf8("body"))
        .mapInArrow(parse_batches, schema)
    )


def _open(file: dict[str, Any]) -> BinaryIO:
    return (
        open_for_reading(file[UNREAD_PATH])
        if file.get(UNREAD_PATH)
        else io.BytesIO((file["body"] or "").encode())
    )


def _validate_file(stream: JsonStream, key: str) -> tuple[str, int | None]:
    """Validate the entire file before any record is emitted. Return its status and the array's member index."""
    member_index = None
    try:
        if stream.peek() == "{":
            for index, name in enumerate(stream.members()):
                if name == key:
                    member_index = index if stream.peek() == "[" else None
                stream.skip()
        else:
            stream.skip()
    except ValueError:
        return UNREADABLE, None
    return (
        UNREADABLE
        if stream.peek()
        else NO_RECORDS_ARRAY if member_index is None else LOADED
    ), member_index


def _elements(stream: JsonStream, member_index: int) -> Iterator[Any]:
    members = stream.members()
    for _ in islice(members, member_index):
        stream.skip()
    next(members)
    for _ in stream.members():
        yield stream.value()
