"""Tests for loaders and text output. All malformed lines and files are synthetic test data."""

import gzip
import json
import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fragmentkit.errors import IntegrityError
from fragmentkit.sources import ratings
from fragmentkit.sources.archives import unpack_bodies, unpack_lines, unpack_named_files
from fragmentkit.sources.businesses import load_businesses
from fragmentkit.sources.locations import SUPERSEDED, Location
from fragmentkit.sources.movies import load_movies
from fragmentkit.sources.ratings import (
    append_rating_files,
    summarize_rejected_lines,
    load_ratings,
)
from fragmentkit.sources.text import TextFiles, with_dump_line, write_lines
from tests.comparing import assert_same_rows
from tests.helpers import read_output, write_files


def test_rating_lines_are_loaded_skipped_or_quarantined(warehouse, tmp_path):
    files = {
        "a.dat": "user::movie::rating::time\n007::20::4.50::1\r\n\r\n\n1::2::9::1",
        "b.dat": "1::2::3,5::1\n1::2\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    (tmp_path / "in" / "c.dat.gz").write_bytes(gzip.compress(b"3::4::0::1\n"))
    for _ in range(2):
        assert load_ratings(warehouse, "ratings", input_dir) == (3, 2, 3)
        assert_same_rows(
            warehouse.read("ratings"), [(7, 20, 4.5), (1, 2, 9.0), (3, 4, 0.0)]
        )
    errors_df = summarize_rejected_lines(warehouse.read("ratings_rejected")).drop(
        "example"
    )
    assert_same_rows(
        errors_df,
        [("a.dat", "userid", 1), ("b.dat", "rating", 1), ("b.dat", "field_count", 1)],
    )


def test_load_with_missing_rows_is_not_committed(warehouse, tmp_path, monkeypatch):
    input_dir = write_files(tmp_path / "in", {"a.dat": "1::2::3::4\n5::6::1::8\n"})
    original_replace = warehouse.replace
    monkeypatch.setattr(
        warehouse,
        "replace",
        lambda name, df, *_: original_replace(name, df.limit(1) if _ else df),
    )
    with pytest.raises(IntegrityError):
        load_ratings(warehouse, "ratings", input_dir)
    assert warehouse.tables() == []


def test_rating_files_are_appended_exactly_once_after_failed_commit(
    warehouse, tmp_path, monkeypatch
):
    input_dir = write_files(tmp_path / "in", {"day 1.dat": "1::1::1::1\nbad\n"})
    append_rating_files(warehouse, "ratings", input_dir)
    write_files(tmp_path / "in", {"b+c.dat": "2::2::2::2\n\n2::2::2::2\n"})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "publish_text", lambda *_: 1 / 0)
        append_rating_files(warehouse, "ratings", input_dir)
    for _ in range(2):
        log_df = append_rating_files(warehouse, "ratings", input_dir)
        assert_same_rows(log_df, [("day 1.dat", 1, 0, 1), ("b+c.dat", 2, 1, 0)])
        assert_same_rows(
            warehouse.read("ratings"), [(1, 1, 1.0), (2, 2, 2.0), (2, 2, 2.0)]
        )
        assert_same_rows(warehouse.read("ratings_rejected"), [("day 1.dat", "bad")])


def test_new_files_are_read_by_path_in_fixed_size_batches(
    warehouse, tmp_path, monkeypatch
):
    input_dir = write_files(tmp_path / "in", {"old": "0::0::0::0\n"})
    batches = []
    read_lines = TextFiles.lines
    append_rating_files(warehouse, "ratings", input_dir)
    names = ["a b", "a*", "a[1]", "{a,b}", "100%"]
    write_files(tmp_path / "in", dict.fromkeys(names, "1::1::1::1\n"))
    monkeypatch.setattr(ratings, "FILES_PER_APPEND", 2)
    monkeypatch.setattr(
        TextFiles,
        "lines",
        lambda *args, only: batches.append(only) or read_lines(*args, only=only),
    )
    log_df = append_rating_files(warehouse, "ratings", input_dir)
    assert_same_rows(log_df, [(name, 1, 0, 0) for name in ["old", *names]])
    assert list(map(len, batches)) == [2, 2, 1]


def test_part_file_directories_are_appended_exactly_once(spark, warehouse):
    lines = [
        (name, "1::1::1::1") for name in ("", "007", "7", "a/b: 100%.dat", "7", "new")
    ]
    for batch in (lines[:1], lines[:5], lines, lines):
        files = unpack_named_files(spark.createDataFrame(batch, ["file_name", "line"]))
        log_df = append_rating_files(warehouse, "ratings", files)
        assert_same_rows(
            log_df.select("file_name", "rows_loaded"),
            Counter(name for name, _ in batch).items(),
        )
        assert warehouse.read("ratings").count() == len(batch)


def test_load_movies_keeps_literal_quotes_and_parses_null_marker(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"m.dat": '1_"Open, (1990)_A|B\n\\N__\\N\n\n2_under_score_A\n'}
    )
    assert load_movies(warehouse, "movies", input_dir) == (2, 1, 1)
    assert_same_rows(
        warehouse.read("movies"), [(1, '"Open, (1990)', "A|B"), (None, "", None)]
    )


def test_business_files_are_loaded_logged_and_quarantined(warehouse, tmp_path):
    record = {
        "name": "Café",
        "categories": "Food",
        "latitude": " 41.5",
        "longitude": 50,
        "stars": 4,
    }
    files = {
        "good.json": json.dumps({"BusinessRecords": [None, record]}),
        "twice.json": '{"BusinessRecords": [{"name": "Inn", "open": true, "open": false}]}',
        "cut.json": '{"BusinessRecords": [{"name": "Inn"}, {"na',
        "other.json": '{"Listings": []}',
    }
    load_businesses(warehouse, "shops", write_files(tmp_path / "in", files))
    stored_df = warehouse.read("shops").select(
        "record_no", "name", "categories", "latitude", "longitude"
    )
    assert_same_rows(
        stored_df, [(1, "Café", None, 41.5, 50.0), (0, "Inn", None, None, None)]
    )
    errors = {"cut.json": "unreadable", "other.json": "no_records_array"}
    assert_same_rows(
        warehouse.read("shops_rejected"),
        [(name, files[name], error) for name, error in errors.items()],
    )
    loaded_df = (
        warehouse.read("shops_load_log").filter("status = 'loaded'").drop("status")
    )
    assert_same_rows(loaded_df, [("good.json", 1, 1), ("twice.json", 1, 0)])


def test_malformed_json_line_does_not_affect_other_lines(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"all.jsonl": '{"name": "Inn"}\r\n{"name": "Cu\n\n{"name": "Bar"}'},
    )
    load_businesses(warehouse, "shops", input_dir, json_lines=True)
    assert_same_rows(warehouse.read("shops").select("name"), [("Inn",), ("Bar",)])
    assert warehouse.read("shops_rejected").count() == 1


@pytest.mark.parametrize(
    "odd_lines", [[], ["two\nlines", "\n"], ["\N{ZERO WIDTH NO-BREAK SPACE}marked"]]
)
def test_unpacked_lines_round_trip(spark, odd_lines):
    lines = [(line,) for line in (*odd_lines, "plain", "", "ends\r")]
    assert_same_rows(
        unpack_lines(spark.createDataFrame(lines, "line string"))
        .lines(spark)
        .select("line"),
        lines,
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_unpack_bodies_preserves_file_names_on_any_file_system(
    spark, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    output_dir = unpack_bodies(
        spark.createDataFrame(
            [("1.json", "{\n}"), ("-2.json", "")], ["file_name", "body"]
        )
    )
    files = TextFiles(output_dir)
    line_ending = "" if is_mounted else "\n"
    expected = [("1.json", "{\n}" + line_ending), ("-2.json", line_ending)]
    assert_same_rows(files.bodies(spark).select("file_name", "body"), expected)


def test_unpack_bodies_fails_if_output_files_are_missing(spark, monkeypatch):
    monkeypatch.setattr(Location, "count", lambda *_: 0)
    with pytest.raises(IntegrityError, match="share"):
        unpack_bodies(spark.sql("SELECT '1.json' AS file_name, '{}' AS body"))


def test_ratings_are_formatted_with_shortest_representation(spark):
    rng = random.Random(3)
    values = [
        round(10 ** rng.uniform(-2.9, 6.9), rng.randint(3, 18)) for _ in range(5000)
    ]
    dump_df = with_dump_line(
        spark.createDataFrame(
            [(None, value) for value in values], "id bigint, rating double"
        )
    )
    assert [row.line for row in dump_df.collect()] == [f",{value}," for value in values]


def test_write_lines_overwrites_only_previous_text_output(spark, tmp_path):
    for text in ("first", "second"):
        write_lines(spark.sql(f"SELECT '{text}' AS line"), str(tmp_path / "out"))
    assert read_output(tmp_path / "out") == ["second"]
    write_files(tmp_path / "mine", {"notes.txt": "keep"})
    for existing_path in (tmp_path, tmp_path / "mine", tmp_path / "mine" / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_lines(spark.sql("SELECT 'x' AS line"), str(existing_path))
    assert (tmp_path / "mine" / "notes.txt").read_text() == "keep"


def test_overwritten_text_output_is_archived(spark, tmp_path):
    report_dir = tmp_path / "daily report"
    for text in ("first", "second", "third"):
        write_lines(spark.sql(f"SELECT '{text}' AS line"), str(report_dir))
    assert [row.value for row in spark.read.text(str(report_dir)).collect()] == [
        "third"
    ]
    assert sorted(map(read_output, (tmp_path / SUPERSEDED).iterdir())) == [
        ["first"],
        ["second"],
    ]


def test_failed_write_preserves_previous_text_output(spark, tmp_path):
    write_lines(spark.sql("SELECT 'first' AS line"), str(tmp_path / "out"))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        write_lines(
            spark.range(4).selectExpr(
                "if(id < 3, 'x', raise_error('stopped')) AS line"
            ),
            str(tmp_path / "out"),
        )
    assert read_output(tmp_path / "out") == ["first"]


def test_existing_files_are_detected_in_path_with_glob_characters(spark, tmp_path):
    existing_dir = write_files(tmp_path / "mine [1]", {"notes.txt": "keep"})
    with pytest.raises(FileExistsError):
        write_lines(spark.sql("SELECT 'x' AS line"), existing_dir)
