"""Build verified near-duplicate clusters from hash buckets without enumerating candidate pairs.

Buckets with the same minimum node, their hub, form one neighbourhood, so a node is shuffled once
per hub instead of once per band. Neighbourhoods are split into blocks of bounded size. A task
verifies a block exactly and emits at most one edge per node. In a large group of near-duplicates
this connects almost everything, so only minority nodes (those outside the largest component) still
need comparing with the other blocks. When there are many, as with texts that only share a template,
an exact bound first prunes those that cannot match any other. Any two nodes that share a bucket and
pass verification therefore end up in the same component, and no size caps are applied.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import settle
from millrace.operators.graphs import connected_nodes
from millrace.operators.joins import lookup

# Takes a list of payloads and returns a symmetric boolean matrix marking near-duplicate pairs.
SimilarityPredicate = Callable[[list], np.ndarray]

# Takes a payload DataFrame and returns the ``slack`` of each ``node`` that could match one with a
# different ``label``. Two such nodes can match only if the sum of their slacks is non-negative.
BoundFunction = Callable[[DataFrame], DataFrame]

BLOCK_NODES = 96
BLOCK_BYTES = 8 << 20


def build_neighbourhoods(buckets: DataFrame) -> DataFrame:
    """Return distinct (``hub``, ``node``) pairs for nodes that share a ``bucket`` with another."""
    ranges = buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = ranges.filter(F.col("hub") != F.col("last")).drop("last")
    return settle(
        lookup(buckets, hubs, "bucket", how="inner").select("hub", "node").distinct()
    )


def verified_components(
    neighbours: DataFrame,
    payloads: DataFrame,
    are_near: SimilarityPredicate,
    bound: BoundFunction | None = None,
) -> DataFrame:
    """Map each linked ``node`` to ``component``, the minimum node of its connected component.

    The minimum node itself has no output row. ``payloads`` must be materialised, with one row per
    node holding its ``payload`` and the payload size in ``bytes``.
    """
    members = lookup(neighbours, payloads.select("node", "bytes"), "node")
    block_counts = members.groupBy("hub").agg(_required_block_count().alias("blocks"))
    members = settle(
        lookup(members, block_counts, "hub").withColumn(
            "block", _assign_block("blocks")
        )
    )
    block_ids = F.when(
        F.col("node") == F.col("hub"), _all_block_ids("blocks")
    ).otherwise(F.array("block"))
    tiles = members.withColumns({"label": F.col("node"), "party": F.lit(0)})
    edges = _links(tiles.withColumn("block", F.explode(block_ids)), payloads, are_near)
    components = connected_nodes(edges)

    multi_block_members = members.filter(F.col("blocks") > 1)
    if multi_block_members.isEmpty():
        return components
    candidates = _flag_minority_nodes(with_component(multi_block_members, components))
    if (
        bound
        and not _count_minority_blocks(candidates)
        .filter(F.col("parties") > 1)
        .isEmpty()
    ):
        candidates = _prune_by_bound(candidates, payloads, bound)
    cross_edges = _links(_build_minority_tiles(candidates), payloads, are_near)
    if cross_edges.isEmpty():
        return components
    merged = connected_nodes(cross_edges)
    remapped = lookup(components, merged.toDF("component", "merged"), "component")
    return remapped.select(
        "node", F.coalesce("merged", "component").alias("component")
    ).union(merged)


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, defaulting to the node itself if it has no edges."""
    joined = lookup(nodes, components, "node")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _required_block_count() -> Column:
    return F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("bytes") / BLOCK_BYTES))


def _assign_block(count: str) -> Column:
    return F.pmod(F.xxhash64("hub", "node"), count)


def _all_block_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _flag_minority_nodes(members: DataFrame) -> DataFrame:
    """Label nodes by component and set ``stray`` on those outside their hub's largest component."""
    members = members.withColumnRenamed("component", "label")
    sizes = members.groupBy("hub", "label").count()
    largest = sizes.groupBy("hub").agg(
        F.max(F.struct("count", "label"))["label"].alias("main")
    )
    return settle(
        lookup(members, largest, "hub").withColumn("stray", F.expr("label != main"))
    )


def _count_minority_blocks(members: DataFrame) -> DataFrame:
    """Count the blocks (``parties``) needed to hold each neighbourhood's minority nodes."""
    return (
        members.filter("stray")
        .groupBy("hub")
        .agg(_required_block_count().alias("parties"))
    )


def _prune_by_bound(
    members: DataFrame, payloads: DataFrame, bound: BoundFunction
) -> DataFrame:
    """Keep members whose slack plus their neighbourhood's maximum slack is non-negative."""
    slacks = bound(payloads.join(members.select("node", "label").distinct(), "node"))
    candidates = settle(lookup(members, slacks, "node", how="inner"))
    max_slacks = candidates.groupBy("hub").agg(F.max("slack").alias("best"))
    return settle(
        lookup(candidates, max_slacks, "hub").filter(
            F.col("slack") + F.col("best") >= 0
        )
    )


def _build_minority_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of minority nodes (``party``) with every block in its neighbourhood."""
    candidates = lookup(members, _count_minority_blocks(members), "hub", how="inner")
    minority_nodes = candidates.filter("stray").withColumn(
        "party", _assign_block("parties")
    )
    return candidates.withColumn(
        "party", F.explode(_all_block_ids("parties"))
    ).unionByName(
        minority_nodes.withColumn("block", F.explode(_all_block_ids("blocks")))
    )


def _links(
    tiles: DataFrame, payloads: DataFrame, are_near: SimilarityPredicate
) -> DataFrame:
    """Verify each tile and return edges from each label to the minimum label connected to it."""
    tile_nodes = tiles.select(
        F.xxhash64("hub", "block", "party").alias("tile"), "node", "label"
    )
    tile_payloads = lookup(tile_nodes, payloads, "node").select(
        "tile", "label", "payload"
    )
    sorted_tiles = tile_payloads.repartition("tile").sortWithinPartitions("tile")
    return settle(
        sorted_tiles.mapInArrow(
            partial(_verify_tiles, are_near), "high bigint, low bigint"
        )
    )


def _verify_tiles(
    are_near: SimilarityPredicate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    tiles = groupby(rows, itemgetter(0))
    edges = (
        edge for _, tile in tiles for edge in _find_tile_edges(are_near, list(tile))
    )
    while chunk := list(islice(edges, 1 << 14)):
        yield pa.record_batch(list(zip(*chunk)), ["high", "low"])


def _find_tile_edges(
    are_near: SimilarityPredicate, tile: list[tuple]
) -> set[tuple[int, int]]:
    _, labels, payloads = zip(*tile)
    adjacency, min_labels = are_near(list(payloads)), np.array(labels)
    while True:
        next_labels = np.where(adjacency, min_labels, min_labels[:, None]).min(axis=1)
        if (next_labels == min_labels).all():
            break
        min_labels = next_labels
    return {
        (label, root)
        for label, root in zip(labels, min_labels.tolist())
        if label != root
    }
