"""Load rating files into the range and round-robin layouts, then apply inserts or write query reports."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from fragmentkit.layouts.audit import check_layouts
from fragmentkit.layouts.lookup import point_query, range_query, format_report_lines
from fragmentkit.layouts.range_layout import RangeLayout
from fragmentkit.layouts.round_robin import RoundRobinLayout
from fragmentkit.layouts.scheme import RangeScheme
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import cached
from fragmentkit.sources.ratings import RATING_COLUMNS, load_ratings
from fragmentkit.sources.text import TextFiles, write_lines
from fragmentkit.sources.warehouse import Warehouse

BASE_TABLE = "ratings"

# Output directory names for the two query reports.
RANGE_REPORT = "RangeQueryOut"
POINT_REPORT = "PointQueryOut"
REPORT_FOLDERS = {"range": RANGE_REPORT, "point": POINT_REPORT}

_INSERT_JOB = "fragment_and_insert"


class Layouts(NamedTuple):
    """The range and round-robin layouts of a warehouse's ratings."""

    by_range: RangeLayout
    round_robin: RoundRobinLayout

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Layouts":
        round_robin = RoundRobinLayout(
            warehouse, "round_robin_ratings", sorted_by="rating"
        )
        return cls(RangeLayout(warehouse, "range_ratings"), round_robin)


def fragment_and_insert(
    warehouse: Warehouse,
    rating_files: str | TextFiles,
    inserts: DataFrame,
    fragment_count: int = 5,
) -> Layouts:
    """Load rating files, write and validate both layouts, then apply `inserts` to both in `insert_id` order.

    Each of the three steps commits atomically with a progress checkpoint. An interrupted run resumes after its
    last completed step when restarted with the same files and fragment count. After a completed run, the next one
    rebuilds the layouts from the files; to append to the existing layouts instead, use `apply_inserts`.
    """
    scheme = RangeScheme.equal_width(fragment_count)
    layouts = Layouts.of(warehouse)

    def load_base_table() -> None:
        load_ratings(warehouse, BASE_TABLE, rating_files, keep_file_order=True)

    def build_layouts() -> None:
        _write_layouts(warehouse, scheme)
        check_layouts(
            warehouse.read(BASE_TABLE).select(*RATING_COLUMNS), fragment_count, *layouts
        )

    steps = (load_base_table, build_layouts, lambda: apply_inserts(warehouse, inserts))
    run_params = {
        "files": TextFiles.of(rating_files).path,
        "fragment_count": fragment_count,
    }
    checkpoint = warehouse.progress(_INSERT_JOB)
    completed_steps = (
        checkpoint["steps"] % len(steps)
        if checkpoint and checkpoint["run"] == run_params
        else 0
    )
    for step_number, step in enumerate(
        steps[completed_steps:], start=completed_steps + 1
    ):
        with warehouse.transaction():
            step()
            warehouse.record_progress(
                _INSERT_JOB, {"run": run_params, "steps": step_number}
            )
    return layouts


def apply_inserts(warehouse: Warehouse, inserts: DataFrame) -> None:
    """Atomically insert into both layouts, using each layout's fragment count and deduplicating on `insert_id`."""
    layouts = Layouts.of(warehouse)
    deduped = inserts.select("insert_id", *RATING_COLUMNS).dropDuplicates(["insert_id"])
    with warehouse.transaction(), cached(deduped):
        is_first_batch = "insert_id" not in layouts.round_robin.rows().columns
        run_concurrently(
            warehouse.spark,
            lambda: layouts.by_range.insert(deduped, id_column="insert_id"),
            lambda: layouts.round_robin.insert(
                deduped, "insert_id", may_repeat=not is_first_batch
            ),
        )


def delete_unlisted_movies(warehouse: Warehouse, movies: DataFrame) -> None:
    """Atomically delete ratings from both layouts if their movie is missing from the `movies` catalogue."""
    tasks = (
        partial(layout.delete_unlisted, "movieid", movies.select("movieid1"))
        for layout in Layouts.of(warehouse)
    )
    with warehouse.transaction():
        run_concurrently(warehouse.spark, *tasks)


def fragment_and_query(
    warehouse: Warehouse,
    rating_files: str | TextFiles,
    rating_range: tuple[float, float],
    rating_point: float,
    fragment_count: int = 5,
) -> dict[str, TextFiles]:
    """Load rating files into both layouts, drop the base table, and write the `range` and `point` reports."""
    scheme = RangeScheme.equal_width(fragment_count)
    load_ratings(warehouse, BASE_TABLE, rating_files, keep_file_order=True)
    with warehouse.transaction():
        _write_layouts(warehouse, scheme)
        warehouse.drop(BASE_TABLE)
    write_reports(warehouse, rating_range, rating_point)
    return {
        name: TextFiles(f"{warehouse.path}/{folder}")
        for name, folder in REPORT_FOLDERS.items()
    }


def write_reports(
    warehouse: Warehouse,
    rating_range: tuple[float, float] | None = None,
    rating_point: float | None = None,
) -> dict[str, DataFrame]:
    """Run a `range` query, a `point` query or both against the stored layouts, and overwrite their reports."""
    layouts, queries = Layouts.of(warehouse), {}
    if rating_range is not None:
        queries["range"] = partial(range_query, layouts, *rating_range)
    if rating_point is not None:
        queries["point"] = partial(point_query, layouts, rating_point)
    if not queries:
        raise ValueError("ask for a range, a point or both")

    def write_report(name: str) -> DataFrame:
        matches = queries[name]()
        lines = format_report_lines(matches.select("fragment_name", *RATING_COLUMNS))
        write_lines(lines, f"{warehouse.path}/{REPORT_FOLDERS[name]}")
        return matches

    return dict(
        zip(
            queries,
            run_concurrently(
                warehouse.spark, *(partial(write_report, name) for name in queries)
            ),
            strict=True,
        )
    )


def _write_layouts(warehouse: Warehouse, scheme: RangeScheme) -> None:
    ratings = warehouse.read(BASE_TABLE)
    layouts = Layouts.of(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: layouts.by_range.create(ratings.select(*RATING_COLUMNS), scheme),
        lambda: layouts.round_robin.create_in_file_order(ratings, scheme.count),
    )
