"""Run a job against a warehouse folder. The exit status is 0 on success and 1 on failure."""

import argparse
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fragmentkit.jobs import business_reports, fragmenting, merging, mixed_join, tables
from fragmentkit.layouts import compaction
from fragmentkit.plans.scratch import scratch_scope
from fragmentkit.session import get_session
from fragmentkit.sources.ratings import append_rating_files
from fragmentkit.sources.schemas import TABLE_SCHEMAS
from fragmentkit.sources.text import TextFiles
from fragmentkit.sources.warehouse import Warehouse
from fragmentkit.streaming import inserts, loads
from fragmentkit.streaming.feeds import file_feed, parquet_feed

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        spark = get_session()
        with scratch_scope(spark):
            args.run(Warehouse(spark, args.warehouse, args.inputs), args)
    except (
        PySparkException,
        Py4JJavaError,
        RuntimeError,
        LookupError,
        ValueError,
        OSError,
    ) as error:
        print(f"{args.job} failed: {error}", file=sys.stderr)
        return 1
    print(f"{args.job} succeeded")
    return 0


def fragment_insert(warehouse: Warehouse, args: Arguments) -> None:
    """Load rating files into both layouts, check them, and route a table of inserts into each."""
    fragmenting.fragment_and_insert(
        warehouse, args.rating_files, warehouse.read(args.inserts_table), args.fragments
    )


def fragment_query(warehouse: Warehouse, args: Arguments) -> None:
    """Load rating files into both layouts, and write a range and a point report into the warehouse folder."""
    fragmenting.fragment_and_query(
        warehouse, args.rating_files, tuple(args.range), args.point, args.fragments
    )


def insert(warehouse: Warehouse, args: Arguments) -> None:
    """Add a table of inserts to both stored layouts, keeping what they hold."""
    fragmenting.apply_inserts(warehouse, warehouse.read(args.inserts_table))


def query(warehouse: Warehouse, args: Arguments) -> None:
    """Write a range report, a point report or both from the stored layouts into the warehouse folder."""
    fragmenting.write_reports(warehouse, args.range, args.point)


def delete_unlisted(warehouse: Warehouse, args: Arguments) -> None:
    """Delete from both stored layouts the ratings of movies that a catalogue table does not list."""
    fragmenting.delete_unlisted_movies(warehouse, warehouse.read(args.movies_table))


def compact_fragments(warehouse: Warehouse, args: Arguments) -> None:
    """Merge the small files of a stored layout, and leave its other files untouched."""
    compaction.compact_fragments(warehouse, args.table, args.rows_per_file)


def sort_dump(warehouse: Warehouse, args: Arguments) -> None:
    """Load rating files, sort them by a column, and dump the sorted table as text."""
    tables.sort_and_dump(warehouse, args.rating_files, args.column, args.dump_path)


def join_dump(warehouse: Warehouse, args: Arguments) -> None:
    """Load rating and movie files, join them, and dump the joined table as text."""
    tables.join_and_dump(
        warehouse, args.rating_files, args.movie_files, args.dump_path, *args.on
    )


def refresh_join(warehouse: Warehouse, args: Arguments) -> None:
    """Carry a file of new and revised movies into the catalogue and the join that join-dump has stored."""
    merging.refresh_join(
        warehouse, "ratings", "movies", "rated_movies", args.movie_files
    )


def join_mixed(warehouse: Warehouse, args: Arguments) -> None:
    """Join the relations that are mixed in one text input, and write the joined lines."""
    mixed_join.join_mixed_text(warehouse, args.input_path, args.output_path, args.tags)


def business_search(warehouse: Warehouse, args: Arguments) -> None:
    """Load business JSON files, and write the city report and the nearby report."""
    names = (
        "city_pattern",
        "city_report",
        "categories",
        "point",
        "miles",
        "nearby_report",
    )
    business_reports.load_and_search(
        warehouse, args.business_files, **{name: getattr(args, name) for name in names}
    )


def city_search(warehouse: Warehouse, args: Arguments) -> None:
    """Write the city report from the stored collection."""
    business_reports.write_city_report(
        warehouse.read("businesses"), args.city_pattern, args.report
    )


def nearby_search(warehouse: Warehouse, args: Arguments) -> None:
    """Write the nearby report from the stored collection."""
    stored = warehouse.read("businesses")
    business_reports.write_nearby_report(
        stored, args.categories, args.point, args.miles, args.report
    )


def append_ratings(warehouse: Warehouse, args: Arguments) -> None:
    """Append the rating files that have not been loaded yet to a table."""
    append_rating_files(warehouse, args.table, args.rating_files)


def sort(warehouse: Warehouse, args: Arguments) -> None:
    """Sort a table by a column into an output table."""
    tables.sort_table(warehouse, args.table, args.column, args.output_table)


def join(warehouse: Warehouse, args: Arguments) -> None:
    """Join two tables on one column each into an output table."""
    tables.join_tables(
        warehouse,
        args.left,
        args.right,
        args.left_key,
        args.right_key,
        args.output_table,
    )


def export(warehouse: Warehouse, args: Arguments) -> None:
    """Dump a table as comma-separated text."""
    tables.export_table(warehouse, args.table, args.dump_path)


def compact(warehouse: Warehouse, args: Arguments) -> None:
    """Rewrite a table that many appends have left in small files."""
    warehouse.compact(args.table)


def watch_ratings(warehouse: Warehouse, args: Arguments) -> None:
    """Load the rating files that arrive in a folder into the range layout."""
    lines = TextFiles(args.folder).lines(warehouse.spark, file_feed(warehouse.spark))
    loads.load_rating_lines(
        lines, fragmenting.Layouts.of(warehouse).by_range, interval=args.every
    ).awaitTermination()


def watch_businesses(warehouse: Warehouse, args: Arguments) -> None:
    """Load the business JSON files that arrive in a folder into the collection."""
    loads.load_business_files(
        args.folder, warehouse, "businesses", args.every
    ).awaitTermination()


def watch_inserts(warehouse: Warehouse, args: Arguments) -> None:
    """Route the inserts that arrive in a folder as Parquet files into the range layout, each once."""
    feed = parquet_feed(warehouse.spark, args.folder, TABLE_SCHEMAS["rating_inserts"])
    inserts.insert_by_range(
        feed, fragmenting.Layouts.of(warehouse).by_range, interval=args.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fragmentkit", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    parser.add_argument(
        "--inputs", help="folder of read-only tables named <table>.parquet"
    )
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add(
        run: Callable[[Warehouse, Arguments], None], *positionals: str
    ) -> argparse.ArgumentParser:
        job = jobs.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        job.set_defaults(run=run)
        for name in positionals:
            job.add_argument(name)
        return job

    add(fragment_insert, "rating_files", "inserts_table").add_argument(
        "--fragments", type=int, default=5
    )
    reloading = add(fragment_query, "rating_files")
    reloading.add_argument("--fragments", type=int, default=5)
    for asking in (reloading, add(query)):
        asking.add_argument(
            "--range",
            type=float,
            nargs=2,
            required=asking is reloading,
            metavar=("LOW", "HIGH"),
        )
        asking.add_argument("--point", type=float, required=asking is reloading)
    add(insert, "inserts_table")
    add(delete_unlisted, "movies_table")
    add(compact_fragments, "table").add_argument(
        "--rows-per-file", type=int, default=100_000
    )
    add(refresh_join, "movie_files")
    add(sort_dump, "rating_files", "column", "dump_path")
    joined = add(join_dump, "rating_files", "movie_files", "dump_path")
    joined.add_argument(
        "--on",
        nargs=2,
        default=["movieid", "movieid1"],
        metavar=("RATING_KEY", "MOVIE_KEY"),
    )
    add(join_mixed, "input_path", "output_path").add_argument(
        "--tags", nargs="+", default=["R", "S"]
    )
    search = add(business_search, "business_files", "city_report", "nearby_report")
    search.add_argument("--city-pattern", required=True)
    add(city_search, "city_pattern", "report")
    for nearby in (search, add(nearby_search, "report")):
        nearby.add_argument("--categories", nargs="+", required=True)
        nearby.add_argument(
            "--point",
            type=float,
            nargs=2,
            required=True,
            metavar=("LATITUDE", "LONGITUDE"),
        )
        nearby.add_argument("--miles", type=float, required=True)
    add(append_ratings, "table", "rating_files")
    add(sort, "table", "column", "output_table")
    add(join, "left", "right", "left_key", "right_key", "output_table")
    add(export, "table", "dump_path")
    add(compact, "table")
    for watch in (watch_ratings, watch_businesses, watch_inserts):
        add(watch, "folder").add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    return parser
