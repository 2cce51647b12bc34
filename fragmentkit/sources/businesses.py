"""Business files: one JSON object each, `{"BusinessRecords": [{...}, ...]}`."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.functions.numbers import parse_double
from fragmentkit.plans.sizing import coalesce_small_files
from fragmentkit.sources.envelopes import WHOLE_FILE_BYTES, Envelope, parsed_files
from fragmentkit.sources.json_stream import Number
from fragmentkit.sources.text import LOADED, Reader, TextFiles
from fragmentkit.sources.warehouse import Warehouse, load_log_table, rejected

# The JSON key of the records array, and the fields extracted from each record.
ENVELOPE_KEY = "BusinessRecords"
BUSINESS_COLUMNS = (
    "name",
    "full_address",
    "city",
    "state",
    "categories",
    "latitude",
    "longitude",
)

# Coordinates are declared as strings because they arrive as either JSON numbers or strings.
RECORD_SCHEMA = """struct<
    name: string, full_address: string, city: string, state: string,
    categories: array<string>, latitude: string, longitude: string>"""

# JSON type names, keyed by Spark variant type prefix (unlisted prefixes are numbers) and by Python type.
VARIANT_TYPES = {
    "VOID": "null",
    "STRI": "string",
    "BOOL": "boolean",
    "ARRA": "array",
    "OBJE": "object",
}
PYTHON_TYPES = {
    type(None): "null",
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    Number: "number",
}


def _as_text(value: Any) -> str | None:
    if value is None:
        return None
    text = (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )
    # Replace unpaired surrogates with a question mark to match Spark.
    return text.encode(errors="replace").decode()


def _parse_business(record: dict[str, Any]) -> dict[str, Any]:
    fields = {name: _as_text(record.get(name)) for name in BUSINESS_COLUMNS}
    categories = record.get("categories")
    return fields | {
        "categories": (
            list(map(_as_text, categories)) if isinstance(categories, list) else None
        )
    }


def _variant_field_types(record: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(text) for pair in VARIANT_TYPES.items() for text in pair)
    )

    def get_json_type(_: Column, value: Column) -> Column:
        type_prefix = F.left(
            F.coalesce(F.schema_of_variant(value), F.lit("VOID")), F.lit(4)
        )
        return F.coalesce(F.try_element_at(type_map, type_prefix), F.lit("number"))

    return F.transform_values(record, get_json_type)


def _object_field_types(record: dict[str, Any]) -> list[tuple[str, str]]:
    return list(
        {
            _as_text(name): PYTHON_TYPES[type(value)] for name, value in record.items()
        }.items()
    )


# Two ways to parse the same files: extract the business fields, or report the JSON type of each field.
BUSINESS_ENVELOPE = Envelope(
    ENVELOPE_KEY, RECORD_SCHEMA, lambda record: record, _parse_business
)
FIELD_TYPES_ENVELOPE = Envelope(
    ENVELOPE_KEY, "map<string, variant>", _variant_field_types, _object_field_types
)


def read_business_files(
    spark: SparkSession, path: str, reader: Reader | None = None
) -> DataFrame:
    """Read the files at `path`. Large files get a path instead of a body so that tasks can stream them."""
    return TextFiles(path).bodies(spark, reader, WHOLE_FILE_BYTES)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files, which are splittable at any size. Each line is wrapped as a single-record file body."""
    lines = TextFiles(path).lines(spark).filter(F.col("line").rlike(r"\S"))
    return lines.select(
        "file_name",
        F.concat(F.lit(f'{{"{ENVELOPE_KEY}": ['), "line", F.lit("]}")).alias("body"),
    )


def business_records(elements_df: DataFrame) -> DataFrame:
    """Flatten the elements that are JSON objects into their file columns, `record_no` and `BUSINESS_COLUMNS`."""
    records_df = (
        elements_df.filter(_is_record())
        .select("*", "record.*")
        .drop("body", "status", "record")
    )
    return records_df.withColumns(
        {name: parse_double(F.col(name)) for name in ("latitude", "longitude")}
    )


def unloadable_files(elements_df: DataFrame) -> DataFrame:
    return elements_df.filter(F.col("status") != LOADED).drop("record_no", "record")


def collection_tables(table: str, df: DataFrame) -> dict[str, DataFrame]:
    """Build the collection, quarantine and load log DataFrames from parsed elements, keyed by table name."""
    log_df = df.groupBy("file_name", "status").agg(
        F.count_if(_is_record()).alias("records_loaded"),
        F.count_if(F.col("record_no").isNotNull() & ~_is_record()).alias(
            "elements_skipped"
        ),
    )
    return {
        table: business_records(df),
        rejected(table): unloadable_files(df),
        load_log_table(table): log_df,
    }


def load_businesses(
    warehouse: Warehouse, table: str, path: str, json_lines: bool = False
) -> None:
    """Overwrite a collection, its quarantine table and its load log from the JSON files at `path`.

    The quarantine table stores the name and body of each file that cannot be loaded. Large files have no body.
    """
    files_df = (read_json_lines if json_lines else read_business_files)(
        warehouse.spark, path
    )
    with parsed_files(coalesce_small_files(files_df), BUSINESS_ENVELOPE) as elements_df:
        warehouse.replace_all(collection_tables(table, elements_df))


def _is_record() -> Column:
    return F.col("record").isNotNull()
