"""Cluster similar items that share a bucket, without materializing all pairs in each bucket.

Every member of a bucket is first compared with the bucket's hub, which links a group of duplicates in a linear number
of comparisons. After that, only pairs from different clusters can change the result. Buckets with such pairs are split
into tiles, and each task returns at most a spanning forest of the matches in its tiles. The clusters are therefore
identical to those from an all-pairs comparison within every bucket.
"""

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragmentkit.llm.kernels.arrays import counts_to_offsets, runs, concat_ranges
from fragmentkit.llm.staging import stage
from fragmentkit.operators.components import connected_components
from fragmentkit.operators.joins import balanced_join
from fragmentkit.plans.sizing import shuffle_partitions

# Approximate number of bucket members on each side of a tile, and of pairs prefiltered per batch.
TILE_SIDE = 512
SCREENED_PAIRS = 1 << 18

Summaries = dict[str, np.ndarray]


class PairMatcher(NamedTuple):
    """Matching callbacks: `could_match` prefilters by summary, `read` decodes contents, `matches` verifies a pair."""

    could_match: Callable[[Summaries, Summaries], np.ndarray]
    read: Callable[[pa.Array], list]
    matches: Callable[[Any, Any], bool]


def cluster_items(items: DataFrame, matcher: PairMatcher) -> DataFrame:
    """Map the `digest` of each matched item to `class_key`, the digest of its cluster's representative.

    Each item has a unique `node`, a `digest`, `postings` of (`key`, `indexed`), a small numeric `summary` and its
    `content`. Two items are a candidate pair if they share a key and at least one of the two postings is indexed.
    A bucket's hub is the indexed member with the smallest summary.
    """
    postings = items.select("node", "summary", F.inline("postings"))
    hub_links = _links_to_hubs(postings, items, matcher)
    clusters = connected_components(hub_links)

    candidates = stage(
        _map_tiles(
            _assign_tiles(postings, clusters),
            lambda t: _find_candidate_members(t, matcher),
        )
    )
    if not candidates.isEmpty():
        with_content = balanced_join(
            candidates, items.select("node", "content"), ["node"]
        )
        tile_links = _map_tiles(
            with_content, lambda t: _spanning_links(t, matcher), "a bigint, b bigint"
        )
        clusters = connected_components(hub_links.union(stage(tile_links)))
    digests = items.select("node", "digest")
    keyed_clusters = balanced_join(
        clusters, digests.toDF("component", "class_key"), ["component"]
    )
    return keyed_clusters.join(digests, "node").select("digest", "class_key")


def _links_to_hubs(
    postings: DataFrame, items: DataFrame, matcher: PairMatcher
) -> DataFrame:
    def prefilter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(
                matcher.could_match(*map(_fields, batch.columns[2:]))
            )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = map(
                matcher.matches,
                matcher.read(batch["content_a"]),
                matcher.read(batch["content_b"]),
            )
            yield batch.select(["a", "b"]).filter(np.fromiter(is_match, bool))

    hubs = (
        postings.filter("indexed")
        .groupBy("key")
        .agg(F.min(F.struct("summary", "node")).alias("hub"))
    )
    hub_pairs = balanced_join(postings, stage(hubs), ["key"]).filter("node != hub.node")
    hub_pairs = hub_pairs.selectExpr(
        "node AS a", "hub.node AS b", "summary", "hub.summary AS hub_summary"
    )
    pairs = stage(
        hub_pairs.mapInArrow(prefilter_pairs, "a bigint, b bigint").distinct()
    )
    for side in "ab":
        pairs = balanced_join(
            pairs,
            items.selectExpr(f"node AS {side}", f"content AS content_{side}"),
            [side],
        )
    return stage(pairs.mapInArrow(verify_pairs, "a bigint, b bigint"))


def _assign_tiles(postings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign the members of each bucket that spans multiple clusters to a grid of tiles.

    Members outside the bucket's largest cluster are probes (`seeks` is true), and all members are targets. A probe is
    replicated across one grid row and a target across one column, so each probe-target pair shares exactly one `tile`.
    """
    labelled = stage(
        postings.join(clusters, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    counts = labelled.groupBy("key", "component").agg(
        F.count("*").alias("size"), F.bool_or("indexed").alias("listed")
    )
    buckets = counts.groupBy("key").agg(
        F.expr("max(struct(size, component)).component AS largest"),
        F.expr(
            f"if(bool_or(listed), ceil((sum(size) - max(size)) / {TILE_SIDE}), 0) AS rows"
        ),
        F.expr(f"ceil(sum(size) / {TILE_SIDE}) AS columns"),
    )
    members = balanced_join(labelled, stage(buckets.filter("rows > 0")), ["key"])
    row = "transform(sequence(0, columns - 1), c -> struct(true, pmod(xxhash64(node), rows) * columns + c))"
    column = "transform(sequence(0, rows - 1), r -> struct(false, r * columns + pmod(xxhash64(node), columns)))"
    tiled = members.selectExpr(
        "*",
        f"inline(if(component = largest, {column}, {row} || {column})) AS (seeks, place)",
    )
    return tiled.selectExpr(
        "xxhash64(key) + place AS tile",
        "seeks",
        "node",
        "summary",
        "indexed",
        "component",
        "largest",
    )


def _map_tiles(
    visits: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str | None = None
) -> DataFrame:
    """Apply `func` to batches of complete tiles. Within each tile, targets are sorted before probes."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if last_tile_start := int(
                np.searchsorted(batch["tile"], batch["tile"][-1].as_py())
            ):
                yield from func(
                    pa.Table.from_batches([*buffer, batch[:last_tile_start]])
                ).to_batches()
                buffer = []
            buffer.append(batch[last_tile_start:])
        if buffer:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    shuffled = visits.repartition(
        shuffle_partitions(visits.sparkSession), "tile"
    ).sortWithinPartitions("tile", "seeks")
    return shuffled.mapInArrow(process_partition, schema or visits.schema)


def _find_candidate_pairs(
    tiles: pa.Table, matcher: PairMatcher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of probe-target pairs from different clusters that pass the summary prefilter."""
    tile, is_probe, indexed, component, largest = (
        tiles[name].to_numpy()
        for name in ("tile", "seeks", "indexed", "component", "largest")
    )
    summaries, (starts, sizes), probes = (
        _fields(tiles["summary"].combine_chunks()),
        runs(tile),
        np.flatnonzero(is_probe),
    )
    target_starts = np.repeat(starts, sizes)[probes]
    target_counts = np.repeat(
        np.add.reduceat(~is_probe, starts, dtype=np.int64), sizes
    )[probes]
    for start, count in zip(
        *runs(counts_to_offsets(target_counts)[:-1] // SCREENED_PAIRS), strict=True
    ):
        chunk = slice(start, start + count)
        a, b = np.repeat(probes[chunk], target_counts[chunk]), concat_ranges(
            target_starts[chunk], target_counts[chunk]
        )
        should_compare = (indexed[a] | indexed[b]) & (
            (component[b] == largest[b]) | (component[b] < component[a])
        )
        a, b = a[should_compare], b[should_compare]
        mask = matcher.could_match(
            *(
                {name: values[side] for name, values in summaries.items()}
                for side in (a, b)
            )
        )
        yield a[mask], b[mask]


def _find_candidate_members(tiles: pa.Table, matcher: PairMatcher) -> pa.Table:
    """Return the rows that appear in a candidate pair, since only these need their content joined in."""
    is_candidate = np.zeros(len(tiles), bool)
    for a, b in _find_candidate_pairs(tiles, matcher):
        is_candidate[a] = is_candidate[b] = True
    return tiles.filter(is_candidate)


def _spanning_links(tiles: pa.Table, matcher: PairMatcher) -> pa.Table:
    """Return a spanning forest of the links between clusters, using union-find to skip already connected pairs."""
    contents = matcher.read(tiles["content"].combine_chunks())
    component = tiles["component"].to_pylist()
    parents = {}

    def find_root(label: int) -> int:
        while label in parents:
            parents[label] = label = parents.get(parents[label], parents[label])
        return label

    for probes, targets in _find_candidate_pairs(tiles, matcher):
        for a, b in zip(probes.tolist(), targets.tolist(), strict=True):
            root_a = find_root(component[a])
            root_b = find_root(component[b])
            if root_a != root_b and matcher.matches(contents[a], contents[b]):
                parents[root_a] = root_b
    return pa.table(
        {
            "a": pa.array(parents.keys(), pa.int64()),
            "b": pa.array(parents.values(), pa.int64()),
        }
    )


def _fields(summaries: pa.StructArray) -> Summaries:
    return {
        field.name: summaries.field(field.name).to_numpy() for field in summaries.type
    }
