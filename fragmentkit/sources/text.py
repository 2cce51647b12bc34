"""Read and write text files."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from fragmentkit.errors import IntegrityError
from fragmentkit.functions.text import concat_delimited
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.sizing import coalesce_small_files
from fragmentkit.sources.locations import Location, escape_glob
from fragmentkit.sources.task_files import STREAMABLE_SCHEMES
from fragmentkit.sources.warehouse import Warehouse, rejected

Reader = DataFrameReader | DataStreamReader

LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"

UNREAD_PATH = "unread_path"
# Extensions of files that Spark decompresses on read.
COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst|zstd)\z"

# Derive `file_name` from a URL-encoded name or from the partition column of a directory of part files.
FILE_NAME_EXPR = (
    "if(contains({0}, '%'), url_decode(replace({0}, '+', '%2B')), {0}) AS file_name"
)
FOLDER_NAME_EXPR = "coalesce(file_name, '') AS file_name"

# The entries that Spark creates in a text output directory.
TEXT_OUTPUT_GLOB = "{part-*.txt,_SUCCESS,_temporary,.*.crc}"


@dataclass(frozen=True)
class TextFiles:
    """A text file, a directory of text files, or a glob pattern.

    `line_end` is the only line separator, so carriage returns are preserved by default. `line_start` is a prefix
    stripped from every line on read. A file too large for one writer may be supplied as part files in a partition
    directory named `file_name=<name>`. Pass a streaming `reader` to get a streaming DataFrame.
    """

    path: str
    line_end: str = "\n"
    line_start: str = ""

    @classmethod
    def of(cls, source: "str | TextFiles") -> "TextFiles":
        return source if isinstance(source, cls) else cls(source)

    def lines(
        self,
        spark: SparkSession,
        reader: Reader | None = None,
        only: Sequence[str] = (),
    ) -> DataFrame:
        """Read one row per line, with `file_name`, `line`, and the source `file_path` and `block_start`.

        Pass paths from `listing` as `only` to avoid reading or listing any other files.
        """
        line_reader = (
            (reader or spark.read).format("text").option("lineSep", self.line_end)
        )
        metadata_columns = (
            "_metadata.file_path",
            "_metadata.file_block_start AS block_start",
        )
        line_expr = (
            f"substring(value, {len(self.line_start) + 1})"
            if self.line_start
            else "value"
        )
        return self._scan(
            spark,
            line_reader,
            "value string",
            f"{line_expr} AS line",
            *metadata_columns,
            only=only,
        )

    def bodies(
        self,
        spark: SparkSession,
        reader: Reader | None = None,
        max_bytes: int | None = None,
    ) -> DataFrame:
        """Read one row per file, with `file_name` and `body`. Streaming reads skip empty files; see `empty_files`.

        Files larger than `max_bytes` that a task can stream get an `UNREAD_PATH` instead of a body.
        """
        can_stream = (
            max_bytes is not None
            and Location(spark, self.path).scheme() in STREAMABLE_SCHEMES
        )
        too_large = f"_metadata.file_size > {max_bytes} AND _metadata.file_name NOT RLIKE r'{COMPRESSED_SUFFIX_PATTERN}'"
        is_large = f"{too_large if can_stream else 'false'} AS is_large"

        def read_bodies() -> DataFrame:
            file_reader = (
                (reader or spark.read).format("text").option("wholetext", True)
            )
            return self._scan(
                spark, file_reader, "value string", "value AS body", is_large
            ).filter("NOT is_large")

        def list_unread() -> DataFrame:
            files_df = self._list(spark, reader, f"path AS {UNREAD_PATH}", is_large)
            if files_df.isStreaming:
                return files_df.filter("is_large")
            return (
                coalesce_small_files(files_df)
                .filter("is_large")
                .unionByName(_find_empty_files(files_df), allowMissingColumns=True)
            )

        bodies_df, unread_df = (
            (read_bodies(), list_unread())
            if reader
            else run_concurrently(spark, read_bodies, list_unread)
        )
        return bodies_df.unionByName(unread_df, allowMissingColumns=True).drop(
            "is_large"
        )

    def empty_files(self, spark: SparkSession) -> DataFrame:
        """Return the `file_name` and an empty `body` for each zero-byte file."""
        return _find_empty_files(self._list(spark, None))

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the `file_name` and `path` of each non-empty file, or its partition directory, without reading data."""
        return self._list(
            spark,
            None,
            r"regexp_replace(path, r'(/file_name=[^/]*)/[^/]*\z', '$1') AS path",
        ).distinct()

    def _list(
        self, spark: SparkSession, reader: Reader | None, *columns: str
    ) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self._scan(
            spark, (reader or spark.read).format("binaryFile"), schema, *columns
        )

    def _scan(
        self,
        spark: SparkSession,
        reader: Reader,
        schema: str,
        *columns: str,
        only: Sequence[str] = (),
    ) -> DataFrame:
        paths = list(map(escape_glob, only)) or self.path
        if Location(spark, self.path).count("file_name=*"):
            reader = reader.option("basePath", self.path) if only else reader
            return (
                reader.schema(f"{schema}, file_name string")
                .load(paths)
                .selectExpr(FOLDER_NAME_EXPR, *columns)
            )
        return (
            reader.schema(schema)
            .load(paths)
            .selectExpr(FILE_NAME_EXPR.format("_metadata.file_name"), *columns)
        )


class LoadCounts(NamedTuple):
    """Line counts by load status. The three counts sum to the total number of input lines."""

    loaded: int
    skipped: int
    rejected: int


def line_status(is_valid: Column, is_blank: Column) -> Column:
    return F.when(is_valid, LOADED).when(is_blank, SKIPPED).otherwise(REJECTED)


def filter_by_status(parsed_df: DataFrame, status: str) -> DataFrame:
    return parsed_df.filter(F.col("status") == status)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, with their file name and line number where available."""
    columns = [
        name for name in ("file_name", "line_no", "line") if name in parsed_df.columns
    ]
    return filter_by_status(parsed_df, REJECTED).select(*columns)


def load_lines(
    warehouse: Warehouse,
    table: str,
    parsed_df: DataFrame,
    columns: Sequence[str | Column],
    partition_by: str | None = None,
) -> LoadCounts:
    """Overwrite a table with `columns` from the valid lines, and its quarantine table with the rejected lines.

    Line counts are collected during the quarantine write. Nothing is committed unless the table's row count
    matches the number of valid lines.
    """
    metrics = Observation()
    observed_df = parsed_df.observe(
        metrics,
        *(F.count_if(F.col("status") == s).alias(s) for s in LoadCounts._fields),
    )
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                table,
                filter_by_status(parsed_df, LOADED).select(*columns),
                partition_by,
            ),
            lambda: warehouse.replace(rejected(table), rejected_lines(observed_df)),
        )
        counts = LoadCounts(**metrics.get)
        stored_count = warehouse.read(table).count()
        if stored_count != counts.loaded:
            raise IntegrityError(
                f"{table} holds {stored_count} rows for {counts.loaded} good lines"
            )
    return counts


def write_lines(df: DataFrame, target: str | TextFiles) -> None:
    """Write the `line` column to a directory of text files. Sort order is preserved across files in name order.

    Existing text output is backed up and replaced once the write completes; see `Location.replacement`. Raises
    `FileExistsError` if the path contains anything else.
    """
    target = TextFiles.of(target)
    output_dir = Location(df.sparkSession, target.path)
    if output_dir.is_file() or output_dir.count("*") != output_dir.count(
        TEXT_OUTPUT_GLOB
    ):
        raise FileExistsError(
            f"{target.path} holds something other than an earlier text output"
        )
    with output_dir.replacement() as path:
        df.select("line").write.text(path, lineSep=target.line_end)


def with_dump_line(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add a `line` column that concatenates `columns` (default: all), each followed by a comma, e.g. `7,1020,4.0,`."""
    return df.withColumn(
        "line", concat_delimited(*(columns or df.columns), trailing=True)
    )


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists but emits no rows for. The file listing stays in the JVM."""
    spark = files_df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    unpartitioned_df = DataFrame(paths_dataset.toDF(), spark).filter(
        "NOT contains(value, '/file_name=')"
    )
    names_df = unpartitioned_df.selectExpr(
        FILE_NAME_EXPR.format("substring_index(value, '/', -1)")
    )
    return names_df.exceptAll(
        coalesce_small_files(files_df.select("file_name"))
    ).withColumn("body", F.lit(""))
