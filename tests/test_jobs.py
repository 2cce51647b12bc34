"""End-to-end job tests, run through the CLI where a command exists. All names and titles are fictional."""

import json
from pathlib import Path

import pytest

from fragmentkit.cli import main
from fragmentkit.jobs import fragmenting
from fragmentkit.jobs.merging import (
    merge_business_uploads,
    merge_movie_lines,
    refresh_join,
)
from tests.comparing import assert_same_rows
from tests.helpers import with_task_failure, read_output, write_files


@pytest.fixture
def rating_files(tmp_path):
    files = {
        "part-9.dat": "7::10::4.5::1\nheader\n7::11::3::1\n",
        "part-10.dat": "8::10::0.5::1\n8::12::1.5::1",
    }
    return write_files(tmp_path / "ratings", files)


@pytest.fixture
def run(warehouse):
    return lambda *args: main(["--warehouse", warehouse.path, *map(str, args)])


def test_insert_job_resumes_after_last_completed_step(
    spark, warehouse, rating_files, run, monkeypatch
):
    inserts = spark.sql(
        "SELECT 1L AS insert_id, 9L AS userid, 13L AS movieid, 3D AS rating FROM range(2)"
    )
    warehouse.replace("inserts", inserts)
    with pytest.raises(Exception, match="planned failure"):
        fragmenting.fragment_and_insert(
            warehouse, rating_files, with_task_failure(inserts), 3
        )
    layouts = fragmenting.Layouts.of(warehouse)
    assert [layout.rows().count() for layout in layouts] == [4, 4]

    with monkeypatch.context() as patch:
        patch.delattr(fragmenting, "load_ratings")
        fragmenting.fragment_and_insert(warehouse, rating_files, inserts, 3)
    resumed = [layout.rows().select("rating", "fragment") for layout in layouts]
    assert_same_rows(resumed[0], [(4.5, 2), (3.0, 1), (0.5, 0), (1.5, 0), (3.0, 1)])
    assert_same_rows(resumed[1], [(4.5, 0), (3.0, 1), (0.5, 2), (1.5, 0), (3.0, 1)])

    assert run("fragment-insert", rating_files, "inserts", "--fragments", 3) == 0
    assert [layout.rows().count() for layout in layouts] == [5, 5] and warehouse.read(
        "ratings"
    ).count() == 4


def test_query_job_runs_without_base_table(warehouse, rating_files, run):
    assert run("fragment-query", rating_files, "--range", 0, 5, "--point", 3) == 0
    assert run("fragment-query", rating_files, "--range", 1, 2, "--point", 4.5) == 0
    assert not warehouse.has("ratings")
    range_lines, point_lines = (
        sorted(read_output(Path(warehouse.path, f"{kind}QueryOut")))
        for kind in ("Range", "Point")
    )
    assert range_lines == [
        "RangeRatingsPart1,8,12,1.5",
        "RoundRobinRatingsPart3,8,12,1.5",
    ]
    assert point_lines == [
        "RangeRatingsPart4,7,10,4.5",
        "RoundRobinRatingsPart0,7,10,4.5",
    ]


def test_stored_layouts_support_insert_query_and_delete_without_reload(
    spark, warehouse, rating_files, run
):
    def run_point_query(rating):
        assert run("query", "--point", rating) == 0
        return sorted(read_output(Path(warehouse.path, "PointQueryOut")))

    assert (
        run(
            "fragment-query",
            rating_files,
            "--fragments",
            3,
            "--range",
            0,
            5,
            "--point",
            3,
        )
        == 0
    )
    for insert_count in (1, 2):
        columns = (
            "id AS insert_id",
            "id AS userid",
            "20 + id AS movieid",
            "2D AS rating",
        )
        warehouse.replace("inserts", spark.range(insert_count).selectExpr(*columns))
        assert run("insert", "inserts") == 0
    first_insert_lines = [
        "RangeRatingsPart1,0,20,2.0",
        "RoundRobinRatingsPart1,0,20,2.0",
    ]
    second_insert_lines = [
        "RangeRatingsPart1,1,21,2.0",
        "RoundRobinRatingsPart2,1,21,2.0",
    ]
    assert run("compact-fragments", "round_robin_ratings") == 0
    assert run_point_query(2) == sorted(first_insert_lines + second_insert_lines)

    warehouse.replace(
        "movies", spark.sql("SELECT explode(array(21L, 21L, NULL)) AS movieid1")
    )
    assert run("delete-unlisted", "movies") == 0
    files = warehouse.read("range_ratings").inputFiles()
    assert run("delete-unlisted", "movies") == 0
    assert (
        run_point_query(2) == second_insert_lines
        and warehouse.read("range_ratings").inputFiles() == files
    )
    assert run("query") == 1


def test_incremental_join_refresh_matches_full_recompute(
    warehouse, tmp_path, rating_files, run
):
    movies_dir = write_files(
        tmp_path / "movies",
        {"m.dat": "10_Old_A\n10_Twice_A\n11_Same_B\n\\N_Unknown_C\n"},
    )
    updates = {
        "9.dat": "10_Early_A\n11_Same_B\nbroken\n",
        "10.dat": "010_Twice_A\n12_New_\\N\n",
    }
    assert run("join-dump", rating_files, movies_dir, tmp_path / "dump") == 0
    assert run("refresh-join", write_files(tmp_path / "new", updates)) == 0
    expected_movies = [
        (10, "Twice", "A"),
        (11, "Same", "B"),
        (12, "New", None),
        (None, "Unknown", "C"),
    ]
    assert_same_rows(warehouse.read("movies"), expected_movies)
    assert_same_rows(warehouse.read("movies_rejected"), [("9.dat", "broken")])
    assert run("join", "ratings", "movies", "movieid", "movieid1", "fresh") == 0
    assert_same_rows(warehouse.read("rated_movies"), warehouse.read("fresh"))
    assert refresh_join(
        warehouse, "ratings", "movies", "rated_movies", str(tmp_path / "new")
    ).isEmpty()


def test_sort_dump_is_globally_ordered_across_files(tmp_path, run, as_if_large):
    input_dir = write_files(
        tmp_path / "in",
        {"r.dat": "".join(f"1::{i * 37 % 500}::2::1\n" for i in range(500))},
    )
    assert run("sort-dump", input_dir, "movieid", tmp_path / "dump") == 0
    assert len(list((tmp_path / "dump").glob("part-*"))) > 1
    assert read_output(tmp_path / "dump") == [f"1,{movie},2.0," for movie in range(500)]


def test_join_dump_and_table_commands(tmp_path, rating_files, run):
    movies_dir = write_files(
        tmp_path / "movies", {"m.dat": '11_"Tide", Again_\\N\n99_Unrated_Drama\n'}
    )
    assert run("join-dump", rating_files, movies_dir, tmp_path / "dump") == 0
    assert read_output(tmp_path / "dump") == ['7,11,3.0,11,"Tide", Again,,']
    assert run("join", "movies", "movies", "movieid1", "movieid1", "twice") == 0
    assert (
        run("sort", "twice", "genre_right", "ordered") == run("compact", "ordered") == 0
    )
    assert run("export", "ordered", tmp_path / "dump") == 0
    assert read_output(tmp_path / "dump") == ["1,99,Unrated,Drama,99,Unrated,Drama,"]


def test_mixed_join_reports_success_or_failure(warehouse, tmp_path, run, capsys):
    input_dir = write_files(
        tmp_path / "in",
        {"t.txt": "S, 2.0, 50\nR, 2, Ana\nS, 3, 60\nR, two, Bo\nT, 2, open\n"},
    )
    assert run("join-mixed", input_dir, tmp_path / "out") == 0
    assert run("join-mixed", tmp_path / "absent", tmp_path / "out") == 1
    captured = capsys.readouterr()
    assert (
        "join-mixed succeeded" in captured.out and "join-mixed failed" in captured.err
    )
    assert read_output(tmp_path / "out") == ["R, 2, Ana, S, 2.0, 50"]
    assert_same_rows(warehouse.read("tagged_lines_rejected"), [("t.txt", "R, two, Bo")])


def test_business_search_writes_both_reports(tmp_path, run):
    records = [
        {
            "name": "Crêpe",
            "city": "South Tempe",
            "categories": ["Cafes", "Food"],
            "latitude": "41",
            "longitude": 50,
        },
        {
            "name": "Far",
            "city": "Mesa",
            "categories": ["Food", "Cafes"],
            "latitude": 42,
            "longitude": 50,
        },
        {
            "name": "Partial",
            "city": "Mesa",
            "categories": ["Food"],
            "latitude": 40,
            "longitude": 50,
        },
    ]
    input_dir = write_files(
        tmp_path / "in", {"b.json": json.dumps({"BusinessRecords": records})}
    )
    options = [
        "--city-pattern",
        "TEMPE$",
        "--categories",
        "Food",
        "Cafes",
        "--point",
        40,
        50,
        "--miles",
        100,
    ]
    assert (
        run(
            "business-search", input_dir, tmp_path / "city", tmp_path / "near", *options
        )
        == 0
    )
    assert (read_output(tmp_path / "city"), read_output(tmp_path / "near")) == (
        ["CRÊPE$$SOUTH TEMPE$"],
        ["CRÊPE"],
    )

    assert run("city-search", "^mesa", tmp_path / "city") == 0
    assert (
        run(
            "nearby-search",
            tmp_path / "near",
            "--categories",
            "Food",
            "--point",
            42,
            50,
            "--miles",
            1,
        )
        == 0
    )
    assert (len(read_output(tmp_path / "city")), read_output(tmp_path / "near")) == (
        2,
        ["FAR"],
    )


def test_incremental_loads_are_idempotent(
    warehouse, tmp_path, rating_files, data_root, run
):
    uploads_dir = write_files(
        tmp_path / "uploads", {"b.json": '{"BusinessRecords": [{"name": "Inn"}]}'}
    )
    for _ in range(2):
        assert (
            run("append-ratings", "ratings", rating_files)
            == run("watch-businesses", uploads_dir)
            == 0
        )
        assert run("watch-inserts", f"{data_root}/sf0.001/rating_inserts.parquet") == 0
    assert (
        warehouse.read("ratings").count(),
        warehouse.read("businesses").count(),
    ) == (4, 1)
    insert_ids = warehouse.read("range_ratings").select("insert_id")
    assert insert_ids.count() == insert_ids.distinct().count() > 0


def test_movie_merge_is_idempotent(spark, warehouse):
    warehouse.replace(
        "movies", spark.sql("SELECT 1L AS movieid1, 'Old' AS title, 'A' AS genre")
    )
    lines = spark.createDataFrame(
        [(1, "1_New_A"), (2, "2_Other_\\N"), (3, "broken")],
        "line_no bigint, line string",
    )
    for actions in (["updated", "inserted"], ["unchanged", "unchanged"]):
        assert [
            row.action
            for row in sorted(merge_movie_lines(warehouse, "movies", lines).collect())
        ] == actions
        assert_same_rows(
            warehouse.read("movies"), [(1, "New", "A"), (2, "Other", None)]
        )
        assert_same_rows(warehouse.read("movies_rejected"), [(3, "broken")])


def test_business_merge_is_idempotent(spark, warehouse, data_root):
    warehouse.replace(
        "shops", spark.read.parquet(f"{data_root}/sf0.001/businesses.parquet")
    )
    files = spark.read.parquet(f"{data_root}/sf0.001/business_files.parquet")
    files = files.union(
        spark.createDataFrame(
            [(-1, "x.json", '{"BusinessRecords": [{}]}')], files.schema
        )
    )
    merge_business_uploads(warehouse, "shops", files)
    snapshots = {name: warehouse.read(name) for name in warehouse.tables()}
    merge_business_uploads(warehouse, "shops", files)
    for name, snapshot in snapshots.items():
        assert_same_rows(warehouse.read(name), snapshot)
