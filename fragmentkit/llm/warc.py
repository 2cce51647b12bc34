"""WARC I/O for Spark: write a DataFrame of pages to archives, and read archives as hashed byte ranges.

Tasks stream files through PyArrow file systems, so a directory may be on a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fragmentkit.llm.kernels.warc_format import (
    CHUNK,
    read_chunks,
    gzip_member,
    build_resource_record,
    scan_records,
)
from fragmentkit.llm.staging import stage
from fragmentkit.plans.sizing import default_parallelism
from fragmentkit.sources.locations import Location
from fragmentkit.sources.task_files import resolve_file_system, open_for_reading

# Input split size, so that a single large file can be read by many tasks in parallel.
RANGE_BYTES = 128 << 20
SPANS_PER_BATCH = 10_000

SPAN_SCHEMA = pa.schema(
    {
        "replica": pa.int32(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "is_record": pa.bool_(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)


def write_warc(
    pages: DataFrame, output_dir: str, date: str, gzipped: bool = True
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) to a new directory, with one WARC file per non-empty partition.

    Returns each `file` with its `records` and `bytes` counts. Every row, including duplicates, becomes a record with
    the given WARC `date`; nulls are written as empty values. Files are renamed into place only once complete, and a
    retried task overwrites its earlier output.
    """
    if Location(pages.sparkSession, output_dir).count("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    output_uri = Location(pages.sparkSession, output_dir).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        if (first_row := next(rows, None)) is None:
            return
        fs, root = resolve_file_system(output_uri)
        name = f"pages-{TaskContext.get().partitionId():06}.warc{'.gz' * gzipped}"
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK
        ) as out:
            for row in chain([first_row], rows):
                record = build_resource_record(*(value.as_py() for value in row), date)
                out.write(gzip_member(record) if gzipped else record)
                record_count += 1
            size = out.tell()
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"file": [name], "records": [record_count], "bytes": [size]}
        )

    fs, root = resolve_file_system(output_uri)
    fs.create_dir(root)
    page_id, url, html = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("page_id", "url", "html")
    )
    normalized = pages.select(
        page_id, F.make_valid_utf8(url), html.cast("binary")
    ).toDF("page_id", "url", "html")
    return stage(
        normalized.mapInArrow(
            write_partition, "file string, records bigint, bytes bigint"
        )
    )


def hash_spans(spark: SparkSession, replicas: Sequence[str]) -> DataFrame:
    """Split every `.warc` and `.warc.gz` file under `replicas` into records and corrupt spans, and hash each one.

    A `.warc.gz` file has one gzip member per record. `replica` is the directory's index and `file` is the relative
    path within it. `is_record` is true if the span's framing, gzip checksum and block digest are all valid.
    """
    uris = [Location(spark, directory).qualified() for directory in replicas]
    files = stage(
        reduce(
            DataFrame.union,
            (_list(spark, uri, index) for index, uri in enumerate(uris)),
        )
    )
    splits = files.withColumn(
        "start", F.expr(f"explode(sequence(0, greatest(size - 1, 0), {RANGE_BYTES}))")
    )
    tasks = max(
        2 * default_parallelism(spark),
        (files.select(F.sum("size")).first()[0] or 0) // RANGE_BYTES,
    )

    def read_split(replica: int, file: str, size: int, start: int) -> Iterator[tuple]:
        with open_for_reading(f"{uris[replica]}/{file}") as stream:
            for offset, end, headers in scan_records(
                stream, size, start, start + RANGE_BYTES, file.endswith(".gz")
            ):
                digest = hashlib.sha256()
                for chunk in read_chunks(stream, offset, end):
                    digest.update(chunk)
                header_values = (
                    (headers or {}).get(name)
                    for name in ("warc-record-id", "warc-target-uri")
                )
                yield replica, file, offset, end - offset, digest.digest(), headers is not None, *header_values

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = (
            span
            for batch in batches
            for split in batch.to_pylist()
            for span in read_split(**split)
        )
        while span_batch := list(islice(spans, SPANS_PER_BATCH)):
            yield pa.record_batch(list(zip(*span_batch, strict=True)), SPAN_SCHEMA)

    return splits.repartition(tasks, "replica", "file", "start").mapInArrow(
        read_splits, from_arrow_schema(SPAN_SCHEMA)
    )


def _list(spark: SparkSession, address: str, replica: int) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_path = F.substr("path", F.lit(len(address) + 2)).alias("file")
    return reader.load(address).select(
        F.lit(replica).alias("replica"), relative_path, F.col("length").alias("size")
    )
