"""A table layout that is range-partitioned on a single column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.layouts.base import Layout
from fragmentkit.layouts.scheme import FIVE_STAR_SCHEME, FRAGMENT, RangeScheme
from fragmentkit.operators.selection import top_n_per_group
from fragmentkit.plans.scratch import materialize, scratch_scope
from fragmentkit.sources.keyed import find_affected_buckets
from fragmentkit.sources.warehouse import rejected


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `version_columns` descending with nulls last."""
    return top_n_per_group(
        df, keys, [F.desc_nulls_last(name) for name in version_columns]
    )


class RangeLayout(Layout):
    """A layout partitioned by a `RangeScheme`. The metadata table has one row per fragment with its edges."""

    scheme_name = "range"

    def create(self, df: DataFrame, scheme: RangeScheme = FIVE_STAR_SCHEME) -> None:
        """Overwrite the layout with the rows covered by `scheme`. Small fragment counts need no shuffle."""
        self._write(
            scheme.route(df), scheme.count, self._describe(scheme, is_routed=True)
        )

    def ensure(
        self, template_df: DataFrame, scheme: RangeScheme = FIVE_STAR_SCHEME
    ) -> None:
        """Create an empty layout with the schema of `template_df` if the layout does not exist."""
        self._ensure(template_df, self._describe(scheme, is_routed=True))

    def adopt(self, stored_df: DataFrame, scheme: RangeScheme) -> None:
        """Import rows partitioned by another system, preserving their fragment assignments.

        Rows may be in the wrong fragment, so partition pruning is disabled until the layout is repaired or resized.
        """
        self._write(stored_df, scheme.count, self._describe(scheme, is_routed=False))

    def scheme(self) -> RangeScheme:
        return self._open()[0]

    def fragment_count(self) -> int:
        return self.scheme().count

    def between(self, low: float, high: float, column: str = "rating") -> DataFrame:
        """Return the stored rows with `low <= column <= high`, using partition pruning where possible."""
        matches_df = super().between(low, high, column)
        scheme, is_routed = self._open()
        if is_routed and column == scheme.column:
            fragments = scheme.overlapping(low, high)
            return matches_df.filter(
                F.col(FRAGMENT).between(fragments.start, fragments.stop - 1)
            )
        return matches_df

    def insert(self, df: DataFrame, id_column: str | None = None) -> None:
        """Append rows to their fragments and quarantine those outside the scheme.

        If `id_column` is given, rows are deduplicated by ID within and across inserts. IDs must be non-null.
        """
        with self.warehouse.transaction():
            scheme = self.scheme()
            inserts = {
                self.name: scheme.route(df),
                rejected(self.name): scheme.misfits(df),
            }
            if id_column:
                inserts = {
                    table: self._new_to(table, insert_df, id_column)
                    for table, insert_df in inserts.items()
                }
            self.warehouse.append_all(inserts)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
    ) -> None:
        """Upsert into a layout with one row per key, replacing a stored row only with a strictly newer version.

        Rows outside the scheme are ignored, and keys must be non-null. A replaced row is removed from its old fragment.
        Large layouts are bucketed by key, and only the buckets of the incoming keys are read and rewritten.
        """
        with self.warehouse.transaction(), scratch_scope(self.warehouse.spark):
            updates_df = materialize(self.scheme().route(df))
            buckets, stored_df = find_affected_buckets(
                updates_df, self.warehouse, self.name, keys
            )
            union_df = stored_df.withColumn("_is_stored", F.lit(True)).unionByName(
                updates_df, allowMissingColumns=True
            )
            latest_df = get_latest_rows(
                union_df, keys, [*version_columns, "_is_stored"]
            ).drop("_is_stored")
            self.warehouse.swap_buckets(self.name, buckets, latest_df)

    def _describe(self, scheme: RangeScheme, is_routed: bool) -> DataFrame:
        bounds_df = scheme.bounds(self.warehouse.spark)
        return bounds_df.withColumns(
            {"key_column": F.lit(scheme.column), "is_routed": F.lit(is_routed)}
        )

    def _open(self) -> tuple[RangeScheme, bool]:
        metadata_rows = self._read_metadata()
        return (
            RangeScheme.from_bounds(metadata_rows, metadata_rows[0].key_column),
            metadata_rows[0].is_routed,
        )
