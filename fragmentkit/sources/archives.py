"""Unpack raw input, archived as tables of lines or file contents, into files for the loaders to read."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fragmentkit.errors import IntegrityError
from fragmentkit.plans.scratch import new_unique_path
from fragmentkit.sources.locations import Location
from fragmentkit.sources.text import TextFiles

# Spark's line reader drops this character at the start of a file.
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def unpack_lines(lines: DataFrame, order_by: str | None = None) -> TextFiles:
    """Write the `line` column as text files. If given, `order_by` sorts the lines across files in file name order."""
    return _write_text((lines.orderBy(order_by) if order_by else lines).select("line"))


def unpack_named_files(lines: DataFrame) -> TextFiles:
    """Write lines as part files partitioned by `file_name`, so that no task has to hold a whole input file."""
    return _write_text(lines.select("file_name", "line"), "file_name")


def unpack_bodies(files: DataFrame) -> str:
    """Write each `body` to a file named `file_name` in a new directory, and return the directory path.

    Spark's writer needs a directory per name, which is slow for many small files, so on a mounted file system the
    tasks write the files directly. Each is written to a temporary path and then renamed, making retries idempotent.
    """
    spark = files.sparkSession
    files = files.select("file_name", "body")
    output_dir = new_unique_path(spark, "delivery")
    mounted_dir = Location(spark, output_dir).mounted_path()
    if mounted_dir is None:
        files.write.partitionBy("file_name").text(output_dir)
        return output_dir

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = mounted_dir / f".draft-{uuid.uuid4().hex}"
        for batch in batches:
            for name, body in zip(batch["file_name"], batch["body"], strict=True):
                temp_path.write_bytes(body.as_buffer())
                temp_path.replace(temp_path.with_name(name.as_py()))
            yield batch.select(["file_name"])

    mounted_dir.mkdir(parents=True)
    written = files.mapInArrow(write, "file_name string").count()
    visible = Location(spark, output_dir).count("[!.]*")
    if visible != written:
        raise IntegrityError(
            f"{output_dir} shows {visible} of {written} files; all executors must share it"
        )
    return output_dir


def _write_text(lines: DataFrame, *partition_by: str) -> TextFiles:
    """Write plain text, falling back to a line prefix and custom separator if a line has a newline or leading BOM."""
    spark = lines.sparkSession
    observation = Observation()
    files = TextFiles(new_unique_path(spark, "delivery"))
    is_unsafe = F.col("line").contains("\n") | F.col("line").startswith(BYTE_ORDER_MARK)
    lines.observe(observation, F.bool_or(is_unsafe).alias("fragile")).write.partitionBy(
        *partition_by
    ).text(files.path)
    if observation.get["fragile"]:
        files = TextFiles(
            new_unique_path(spark, "delivery"),
            line_end=f"\x1e{uuid.uuid4().hex}\n",
            line_start=">",
        )
        prefixed_lines = lines.withColumn(
            "line", F.concat(F.lit(files.line_start), "line")
        )
        prefixed_lines.write.partitionBy(*partition_by).text(
            files.path, lineSep=files.line_end
        )
    return files
