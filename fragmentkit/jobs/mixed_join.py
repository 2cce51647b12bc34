"""Join the tagged relations in a single text input and write the result as text files."""

from collections.abc import Sequence

from fragmentkit.operators.tagged_joins import join_relations
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import scratch_scope
from fragmentkit.sources.tagged import parse_tagged_lines, tagged_records
from fragmentkit.sources.text import TextFiles, rejected_lines, write_lines
from fragmentkit.sources.warehouse import Warehouse, rejected


def join_mixed_text(
    warehouse: Warehouse,
    source: str | TextFiles,
    output_path: str,
    tags: Sequence[str] = ("R", "S"),
) -> TextFiles:
    """Overwrite `output_path` with the joined lines, and quarantine lines without a numeric join key.

    Raises on failure. The `_SUCCESS` marker is written only when the output is complete.
    """
    spark = warehouse.spark
    source = TextFiles.of(source)
    lines = source.lines(spark)
    output = TextFiles(output_path, source.line_end)
    with scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: write_lines(join_relations(tagged_records(lines), tags), output),
            lambda: warehouse.replace(
                rejected("tagged_lines"), rejected_lines(parse_tagged_lines(lines))
            ),
        )
    return output
