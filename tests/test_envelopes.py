"""Tests for whole-file and streaming parsing of JSON envelopes. All records and malformed files are synthetic."""

import gzip
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fragmentkit.functions.literals import create_literal_df
from fragmentkit.sources import envelopes, json_stream
from fragmentkit.sources.businesses import (
    BUSINESS_ENVELOPE,
    FIELD_TYPES_ENVELOPE,
    business_records,
    load_businesses,
)
from fragmentkit.sources.envelopes import parsed_files
from fragmentkit.sources.json_stream import JsonStream
from fragmentkit.streaming.loads import load_business_files
from tests.awkward_tables import MALFORMED_FILES
from tests.comparing import assert_same_rows
from tests.helpers import write_files

JSON_TOKENS = [
    *"{}[],: \n",
    '"a"',
    '"\\u00e9\\n"',
    '"a":',
    '"',
    *"-1.5e3 0 01 true null NaN [1] {}".split(),
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(JSON_TOKENS), max_size=7), st.integers(1, 30))
def test_json_stream_accepts_only_valid_json_for_any_read_size(tokens, read_size):
    def is_valid(parse) -> bool:
        try:
            return not parse()
        except ValueError:
            return False

    for text in (
        "".join(tokens),
        f'{{"some long key before it": [12345.678e10, {"".join(tokens)}]}}',
    ):
        stream = JsonStream(io.BytesIO(text.encode()))
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(json_stream, "READ_CHARACTERS", read_size)
            accepted = is_valid(lambda stream=stream: stream.skip() or stream.peek())
        assert accepted == is_valid(
            lambda text=text: json.loads(text, parse_constant=int) and False
        )


def test_streaming_parser_matches_whole_file_parser(spark, data_root, monkeypatch):
    edge_cases = [
        '{"BusinessRecords": [{"name": "a"}], "x": [1], "BusinessRecords": [{"name": "half \\ud800", "name": "b"}]}',
        '{"BusinessRecords": [{"name": "\\ud800 \\ud83d\\ude00", "city": true, "categories": [null, 7, "a"]}, [], 1]}',
        '{"BusinessRecords": [], "BusinessRecords": 1}',
    ]
    files = spark.read.parquet(f"{data_root}/sf0.001/business_files.parquet").select(
        "file_id", "body"
    )
    files = files.union(
        create_literal_df(
            spark, enumerate([*MALFORMED_FILES, *edge_cases], -100), files.schema
        )
    )

    def parse() -> list[list]:
        with parsed_files(files, BUSINESS_ENVELOPE) as elements, parsed_files(
            files, FIELD_TYPES_ENVELOPE
        ) as types:
            entries = F.sort_array(F.map_entries("record"))
            return [
                df.collect()
                for df in (
                    business_records(elements),
                    types.withColumn("record", entries),
                )
            ]

    whole_file_results = parse()
    monkeypatch.setattr(envelopes, "WHOLE_FILE_BYTES", -1)
    for streamed_rows, expected in zip(parse(), whole_file_results, strict=True):
        assert_same_rows(streamed_rows, expected)


def test_valid_files_load_with_oversized_or_deeply_nested_ignored_fields(
    warehouse, tmp_path
):
    ignored_fields = {
        "string": f'"x": "{"s" * 21_000_000}"',
        "number": f'"x": {"9" * 12_000}',
        "key": f'"{"k" * 60_000}": 1',
        "nested": f'"x": {"[" * 1100}{"]" * 1100}',
        "deeper": f'"x": {"[" * 200_000}{"]" * 200_000}',
    }
    files = {
        name: f'{{{field}, "BusinessRecords": [{{{field}, "name": "{name}", "categories": ["Food"]}}]}}'
        for name, field in ignored_fields.items()
    }
    corrupt = {
        "mark": '{"BusinessRecords": [{}]},"end of file"] garbage {{{',
        "none": "",
        "cut": files["string"][:-1],
    }
    input_dir = write_files(tmp_path / "in", files | corrupt)
    (tmp_path / "in" / "zipped.gz").write_bytes(gzip.compress(files["string"].encode()))
    load_businesses(warehouse, "shops", input_dir)
    expected = [(name, ["Food"]) for name in [*ignored_fields, "string"]]
    assert_same_rows(warehouse.read("shops").select("name", "categories"), expected)
    for table in ("shops_rejected", "shops_load_log"):
        failed_files = (
            warehouse.read(table)
            .filter("status != 'loaded'")
            .select("file_name", "status")
        )
        assert_same_rows(failed_files, [(name, "unreadable") for name in corrupt])


def test_loads_all_records_from_150_mb_file(warehouse, tmp_path):
    with (tmp_path / "huge file.json").open("w") as out:
        out.write('{"BusinessRecords": [null')
        out.writelines(
            f', {{"name": "{record_no}", "note": "{"n" * 1500}"}}'
            for record_no in range(1, 100_001)
        )
        out.write("]}")
    load_businesses(warehouse, "shops", str(tmp_path / "huge file.json"))
    assert warehouse.read("shops").filter("name = string(record_no)").count() == 100_000
    assert_same_rows(
        warehouse.read("shops_load_log"), [("huge file.json", "loaded", 100_000, 1)]
    )


def test_streaming_load_logs_empty_files_once_and_handles_large_files(
    warehouse, tmp_path
):
    large_json = f'{{"BusinessRecords": [{{"note": "{"n" * 9_000_000}"}}]}}'
    for files in ({"a": ""}, {"b": "", "large": large_json}, {}):
        load_business_files(
            write_files(tmp_path / "in", files), warehouse, "shops"
        ).awaitTermination()
    expected = [
        ("a", "unreadable", 0, 0),
        ("b", "unreadable", 0, 0),
        ("large", "loaded", 1, 0),
    ]
    assert_same_rows(warehouse.read("shops_load_log"), expected)
