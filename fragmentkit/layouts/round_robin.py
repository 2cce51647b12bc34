"""A table layout with round-robin partitioning, so that fragment sizes differ by at most one row."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragmentkit.errors import require_positive_int
from fragmentkit.functions.literals import create_literal_df
from fragmentkit.functions.text import quoted
from fragmentkit.layouts.base import Layout
from fragmentkit.layouts.scheme import FRAGMENT
from fragmentkit.operators.ordering import (
    NumberedRows,
    number_by_sequence,
    number_in_file_order,
)
from fragmentkit.plans.scratch import materialize, scratch_scope
from fragmentkit.sources.warehouse import Warehouse

_ROUND_ROBIN_INDEX = "_turn"


class RoundRobinState(NamedTuple):
    """The round-robin assignment state after `row_count` rows."""

    fragment_count: int
    row_count: int = 0

    @property
    def next_insert(self) -> int:
        return self.row_count % self.fragment_count

    def sizes(self) -> list[int]:
        """Return the number of rows in each fragment."""
        base_size = self.row_count // self.fragment_count
        return [
            base_size + (fragment < self.next_insert)
            for fragment in range(self.fragment_count)
        ]

    def describe(self, spark: SparkSession) -> DataFrame:
        row = (self.fragment_count, self.row_count, self.next_insert)
        return create_literal_df(
            spark, [row], "fragment_count int, row_count bigint, next_insert int"
        )


class RoundRobinLayout(Layout):
    """A layout that assigns zero-based row k to fragment k mod n. Its metadata is a single `RoundRobinState` row."""

    scheme_name = "round_robin"

    def __init__(self, warehouse: Warehouse, name: str, sorted_by: str | None = None):
        """If `sorted_by` is given, each file is sorted by that column so that filters on it can skip most pages."""
        super().__init__(warehouse, name)
        self._sorted_by = sorted_by

    def create(
        self, df: DataFrame, sequence_column: str, fragment_count: int = 5
    ) -> None:
        """Overwrite the layout, assigning rows by the unique integer `sequence_column` regardless of storage order."""
        require_positive_int(fragment_count, "the fragment count")
        self._deal(
            number_by_sequence(df, sequence_column, _ROUND_ROBIN_INDEX),
            RoundRobinState(fragment_count),
        )

    def create_in_file_order(self, df: DataFrame, fragment_count: int = 5) -> None:
        """Like `create`, but for a table loaded with `keep_file_order`, which requires no sort."""
        require_positive_int(fragment_count, "the fragment count")
        self._deal(
            number_in_file_order(df, _ROUND_ROBIN_INDEX),
            RoundRobinState(fragment_count),
        )

    def ensure(self, template_df: DataFrame, fragment_count: int = 5) -> None:
        """Create an empty layout with the schema of `template_df` if the layout does not exist."""
        require_positive_int(fragment_count, "the fragment count")
        self._ensure(
            template_df, RoundRobinState(fragment_count).describe(self.warehouse.spark)
        )

    def adopt(self, balanced_df: DataFrame, state: RoundRobinState) -> None:
        """Overwrite the layout with rows whose fragment sizes already match `state`."""
        self._write(
            balanced_df, state.fragment_count, state.describe(self.warehouse.spark)
        )

    def rotation(self) -> RoundRobinState:
        (row,) = self._read_metadata()
        return RoundRobinState(row.fragment_count, row.row_count)

    def fragment_count(self) -> int:
        return self.rotation().fragment_count

    def insert(
        self, df: DataFrame, sequence_column: str, may_repeat: bool = True
    ) -> None:
        """Append rows ordered by the integer ID in `sequence_column`, resuming from the stored round-robin state.

        Duplicate IDs are skipped and do not advance the state. If all IDs are known to be unique and new, pass
        `may_repeat=False` to skip deduplication.
        """
        with self.warehouse.transaction(), scratch_scope(self.warehouse.spark):
            new_df = (
                materialize(self._new_to(self.name, df, sequence_column))
                if may_repeat
                else df
            )
            self._deal(
                number_by_sequence(new_df, sequence_column, _ROUND_ROBIN_INDEX),
                self.rotation(),
                append=True,
            )

    def _deal(
        self, numbered: NumberedRows, state: RoundRobinState, append: bool = False
    ) -> None:
        fragment = F.expr(
            f"int(({_ROUND_ROBIN_INDEX} - 1 + {state.next_insert}) % {state.fragment_count})"
        )
        new_state = RoundRobinState(
            state.fragment_count, state.row_count + numbered.total
        )
        assigned_df = numbered.rows.withColumn(FRAGMENT, fragment).drop(
            _ROUND_ROBIN_INDEX
        )
        if self._sorted_by:
            assigned_df = assigned_df.sortWithinPartitions(
                FRAGMENT, quoted(self._sorted_by)
            )
        self._write(
            assigned_df,
            new_state.fragment_count,
            new_state.describe(self.warehouse.spark),
            append,
        )
