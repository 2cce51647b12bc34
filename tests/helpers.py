"""Helpers for building test inputs and inspecting query plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame

from fragmentkit.sources.warehouse import Warehouse

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
RATINGS = "load_seq bigint, userid bigint, movieid bigint, rating double"


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_output(folder: Path | str) -> list[str]:
    """Read the lines of all part files in a text output directory, in file name order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    ).split("\n")[:-1]


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any task that reads a row."""
    return df.filter("if(rand() >= 0, raise_error('planned failure'), true)")


@contextmanager
def only_bucket_readable(
    warehouse: Warehouse, table: str, condition: str
) -> Iterator[None]:
    """Temporarily corrupt all buckets except that of the first row matching `condition`, so reading them fails."""
    (bucket,) = (
        warehouse.read(table)
        .filter(condition)
        .select(warehouse.bucketing(table).bucket())
        .first()
    )
    files = Path(warehouse.path, table).rglob("part-*")
    original_contents = {
        file: file.read_bytes()
        for file in files
        if f"_bucket={bucket}" not in file.parts
    }
    assert warehouse.bucketing(table).count > 3
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
