"""Bucket pruning: read only the buckets of a growing table that can contain a batch's keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fragmentkit.functions.text import quoted
from fragmentkit.plans.sizing import scanned_bytes
from fragmentkit.sources.warehouse import Bucketing, Warehouse

BUCKET_BYTES = 64 << 20
# Caps the length of every bucket list.
MAX_BUCKETS = 1 << 17


class AffectedBuckets(NamedTuple):
    """The `rows` in the selected `buckets`, or in the entire table if `buckets` is None."""

    buckets: list[int] | None
    rows: DataFrame


def find_affected_buckets(
    df: DataFrame, warehouse: Warehouse, table: str, keys: Sequence[str]
) -> AffectedBuckets:
    """Return the table buckets that the keys in `df` hash to.

    The table is bucketed by `keys`, and later rebucketed, whenever its buckets grow to twice `BUCKET_BYTES`.
    Each key therefore scans one bucket regardless of table size, and all rebucketing totals two copies of the table.
    """
    bucketing = warehouse.bucketing(table)
    bucket_count = bucketing.count if bucketing and bucketing.keys == list(keys) else 1
    if bucket_count > 1:
        affected = _read_buckets(df, warehouse, table, bucketing)
        if scanned_bytes(affected.rows) <= 2 * BUCKET_BYTES * len(affected.buckets):
            return affected
    else:
        affected = AffectedBuckets(None, warehouse.read(table))
    target_bucket_count = min(
        scanned_bytes(warehouse.read(table)) // BUCKET_BYTES, MAX_BUCKETS
    )
    if target_bucket_count < 2 * bucket_count:
        return affected
    warehouse.compact(table, Bucketing(list(keys), target_bucket_count))
    return _read_buckets(df, warehouse, table, warehouse.bucketing(table))


def _read_buckets(
    df: DataFrame, warehouse: Warehouse, table: str, bucketing: Bucketing
) -> AffectedBuckets:
    # Hashes depend on the data type, so cast the batch's keys to the table's types first.
    keys_df = df.to(
        warehouse.read_buckets(table, []).select(*map(quoted, bucketing.keys)).schema
    )
    buckets = sorted(
        bucket for (bucket,) in keys_df.select(bucketing.bucket()).distinct().collect()
    )
    return AffectedBuckets(buckets, warehouse.read_buckets(table, buckets))
