"""Load rating files with lines in the format `userid::movieid::rating::epoch seconds`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.operators.ordering import POSITION, file_order_columns, number_rows
from fragmentkit.plans.scratch import cached, materialize, scratch_scope
from fragmentkit.sources.text import (
    LOADED,
    REJECTED,
    SKIPPED,
    LoadCounts,
    TextFiles,
    line_status,
    load_lines,
    rejected_lines,
    filter_by_status,
)
from fragmentkit.sources.warehouse import Warehouse, load_log_table, rejected

RATING_COLUMNS = ("userid", "movieid", "rating")
# New files are appended in batches of this size to limit the number of paths per read.
FILES_PER_APPEND = 2000

# Valid field formats: two IDs that fit in 64 bits, a decimal rating, and a timestamp with an optional carriage return.
FIELD_FORMATS = {
    "userid": r"\d{1,18}",
    "movieid": r"\d{1,18}",
    "rating": r"-?\d+(?:\.\d+)?",
    "time": r"\d+\r?",
}
RATING_LINE = rf"\A{'::'.join(FIELD_FORMATS.values())}\z"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add `status` and the `RATING_COLUMNS`, which are only meaningful for valid lines. The timestamp is dropped."""
    line = F.col("line")
    return lines.withColumn(
        "status", line_status(line.rlike(RATING_LINE), line.isin("", "\r"))
    ).selectExpr(
        "*",
        "try_cast(substring_index(line, '::', 1) AS bigint) AS userid",
        "try_cast(substring_index(substring_index(line, '::', 2), '::', -1) AS bigint) AS movieid",
        "try_cast(substring_index(substring_index(line, '::', 3), '::', -1) AS double) AS rating",
    )


def summarize_rejected_lines(quarantine_df: DataFrame) -> DataFrame:
    """Summarize rejections for the data provider, with a `line_count` and an `example` per `file_name` and `fault`.

    `fault` is `field_count` if the number of fields is wrong, otherwise the name of the first malformed field.
    """
    fields = F.split("line", "::")
    reason = F.when(F.size(fields) != len(FIELD_FORMATS), "field_count")
    for index, (name, pattern) in enumerate(FIELD_FORMATS.items()):
        reason = reason.when(~F.get(fields, index).rlike(rf"\A{pattern}\z"), name)
    aggregations = F.count("*").alias("line_count"), F.min("line").alias("example")
    return quarantine_df.groupBy("file_name", reason.alias("fault")).agg(*aggregations)


def load_ratings(
    warehouse: Warehouse,
    table: str,
    source: str | TextFiles,
    keep_file_order: bool = False,
) -> LoadCounts:
    """Overwrite a table with the valid lines from rating files, and quarantine the rejected lines.

    If `keep_file_order` is set, the table also includes the columns required by `number_in_file_order`.
    """
    parsed_df = parse_rating_lines(TextFiles.of(source).lines(warehouse.spark))
    order_columns = file_order_columns() if keep_file_order else []
    return load_lines(warehouse, table, parsed_df, [*RATING_COLUMNS, *order_columns])


def append_rating_files(
    warehouse: Warehouse, table: str, source: str | TextFiles
) -> DataFrame:
    """Incrementally append files that are not yet in the table's load log, and return the log.

    Rows, rejected lines and log entries are committed atomically, so after an interruption a file is either fully
    loaded and logged, or neither. Logged files are not read again.
    """
    spark = warehouse.spark
    files = TextFiles.of(source)
    log_table = load_log_table(table)
    with warehouse.transaction(), scratch_scope(spark):
        if not warehouse.has(log_table):
            _append_lines(warehouse, table, files.lines(spark))
            return warehouse.read(log_table)
        new_files = (
            files.listing(spark)
            .join(warehouse.read(log_table), "file_name", "left_anti")
            .groupBy("file_name")
        )
        queue_df, total = number_rows(
            materialize(new_files.agg(F.collect_list("path").alias("paths"))),
            ["file_name"],
        )
        queue_df = materialize(queue_df)
        for offset in range(0, total, FILES_PER_APPEND):
            batch = queue_df.filter(
                F.col(POSITION).between(offset + 1, offset + FILES_PER_APPEND)
            ).collect()
            _append_lines(
                warehouse,
                table,
                files.lines(
                    spark, only=[path for file in batch for path in file.paths]
                ),
            )
    return warehouse.read(log_table)


def _append_lines(warehouse: Warehouse, table: str, lines: DataFrame) -> None:
    parsed_df = parse_rating_lines(lines)
    valid_df = filter_by_status(parsed_df, LOADED).select(*RATING_COLUMNS)
    # The load log and quarantine table share one cached scan, which keeps the text of rejected lines only.
    rejected_text = F.when(F.col("status") == REJECTED, F.col("line")).alias("line")
    with cached(parsed_df.select("file_name", "status", rejected_text)) as status_df:
        audit_dfs = {
            rejected(table): rejected_lines(status_df),
            load_log_table(table): _build_log_entries(status_df),
        }
        warehouse.append_all({table: valid_df, **audit_dfs})


def _build_log_entries(parsed_df: DataFrame) -> DataFrame:
    metrics = {
        "rows_loaded": LOADED,
        "lines_skipped": SKIPPED,
        "lines_rejected": REJECTED,
    }
    return parsed_df.groupBy("file_name").agg(
        *(F.count_if(F.col("status") == s).alias(n) for n, s in metrics.items())
    )
