"""Base class and shared helpers for range and round-robin layouts."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fragmentkit.functions.text import quoted
from fragmentkit.layouts.scheme import FRAGMENT
from fragmentkit.operators.joins import balanced_join
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.plans.scratch import materialize, scratch_scope
from fragmentkit.sources.warehouse import Warehouse, metadata_table

# Each task writes one file per fragment. Above this many fragments, shuffle first to avoid too many small files.
MAX_FILES_PER_TASK = 16


def is_declared_fragment(fragment_count: int) -> Column:
    return F.col(FRAGMENT).between(0, fragment_count - 1)


def reconstruct(stored_df: DataFrame, fragment_count: int) -> DataFrame:
    """Reconstruct the source table from the declared fragments, preserving duplicate rows."""
    return stored_df.filter(is_declared_fragment(fragment_count)).drop(FRAGMENT)


class Layout(ABC):
    """A warehouse table partitioned by its `fragment` column, with an associated metadata table."""

    scheme_name: str

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name

    @abstractmethod
    def fragment_count(self) -> int:
        """Return the declared number of fragments, including empty ones."""

    def exists(self) -> bool:
        return self.warehouse.has(self.name)

    def rows(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def between(self, low: float, high: float, column: str = "rating") -> DataFrame:
        """Return the stored rows with `low <= column <= high`."""
        return self.rows().filter(
            F.col(quoted(column)).between(low, high) & F.lit(low <= high)
        )

    def reconstruct(self) -> DataFrame:
        return reconstruct(self.rows(), self.fragment_count())

    def delete_unlisted(self, column: str, allowlist_df: DataFrame) -> None:
        """Delete rows whose `column` is non-null and absent from the single-column `allowlist_df`.

        Remaining rows stay in their fragments, and any round-robin state is left unchanged.
        """
        with self.warehouse.transaction(), scratch_scope(self.warehouse.spark):
            stored_df = self.rows()
            allowed_values_df = materialize(allowlist_df.toDF("_listed").distinct())
            joined_df = balanced_join(
                stored_df, allowed_values_df, [column], "left", ["_listed"]
            )
            should_keep = F.col(quoted(column)).isNull() | F.col("_listed").isNotNull()
            if not joined_df.filter(~should_keep).isEmpty():
                self.warehouse.swap_buckets(
                    self.name, None, joined_df.filter(should_keep).drop("_listed")
                )

    def drop(self) -> None:
        with self.warehouse.transaction():
            self.warehouse.drop(self.name)
            self.warehouse.drop(metadata_table(self.name))

    def _read_metadata(self) -> list[Row]:
        return self.warehouse.read(metadata_table(self.name)).collect()

    def _write_metadata(self, metadata_df: DataFrame) -> None:
        self.warehouse.replace(metadata_table(self.name), metadata_df.coalesce(1))

    def _ensure(self, template_df: DataFrame, metadata_df: DataFrame) -> None:
        if not self.exists():
            with self.warehouse.transaction():
                self.warehouse.ensure(
                    self.name,
                    template_df.withColumn(FRAGMENT, F.lit(0)).schema,
                    FRAGMENT,
                )
                self._write_metadata(metadata_df)

    def _write(
        self,
        df: DataFrame,
        fragment_count: int,
        metadata_df: DataFrame,
        append: bool = False,
    ) -> None:
        """Write data and metadata atomically. Multiple tasks write each fragment, so skew causes no bottleneck."""
        if fragment_count > MAX_FILES_PER_TASK:
            df = df.hint("rebalance", FRAGMENT)
        write = self.warehouse.append if append else self.warehouse.replace
        with self.warehouse.transaction():
            run_concurrently(
                self.warehouse.spark,
                lambda: write(self.name, df, FRAGMENT),
                lambda: self._write_metadata(metadata_df),
            )

    def _new_to(self, table: str, df: DataFrame, id_column: str) -> DataFrame:
        """Deduplicate by ID and drop IDs already in `table`. Only stored IDs in the incoming range are checked."""
        deduped_df = df.dropDuplicates([id_column])
        key = F.col(quoted(id_column))
        if (
            self.warehouse.has(table)
            and id_column in (stored_df := self.warehouse.read(table)).columns
        ):
            in_range = key.between(*map(F.lit, df.agg(F.min(key), F.max(key)).first()))
            return deduped_df.join(
                stored_df.filter(in_range).select(key), id_column, "left_anti"
            )
        return deduped_df
