"""Connected components of linked items, where only members of the same group can be linked."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, explode, lit, max_by, pmod

from hazeworks.llm.arrays import offsets_to_segment_ids, reduce_segments
from hazeworks.llm.tiles import TILE_KEYS, assign_tiles, rebatch_by_group
from hazeworks.operators.components import with_components
from hazeworks.operators.joins import join_lookup
from hazeworks.sources.scratch import stage_to_parquet

EDGE_SCHEMA = "member bigint, component bigint"

# Up to this many edges (16 MB) are contracted in a single task to avoid iterative shuffles.
MAX_TASK_EDGES = 1_000_000

# Takes a record batch and returns a vectorized predicate: are the rows at paired indices linked?
LinkPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


class UnionFind:
    """Disjoint sets over the positions of `ids`. Positions with equal ids start in the same set."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._nodes = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def roots(self, positions: np.ndarray) -> np.ndarray:
        return self._roots[self._nodes[positions]]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots(left) != self.roots(right)).any():
            left, right = left[disjoint], right[disjoint]
            root_pairs = self.roots(left), self.roots(right)
            np.minimum.at(self._roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def edges(self) -> pa.RecordBatch:
        """Return an edge from each non-root id to its root, the minimum id in its set."""
        root_ids = self._ids[self._roots]
        non_root = root_ids != self._ids
        return pa.record_batch(
            {"member": self._ids[non_root], "component": root_ids[non_root]}
        )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.column_stack([col.to_numpy() for col in batch.columns]) for batch in batches
    ]:
        endpoints = np.concatenate(edges).ravel()
        union_find = UnionFind(endpoints)
        union_find.join(
            np.arange(0, len(endpoints), 2), np.arange(1, len(endpoints), 2)
        )
        yield union_find.edges()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a staged table mapping each `member` to its `component`, the minimum connected id.

    `edges` must have two id columns. The member with the minimum id in each component is omitted.
    """
    edges = stage_to_parquet(edges.toDF("member", "component").distinct(), "edges")
    if edges.count() <= MAX_TASK_EDGES:
        return stage_to_parquet(
            edges.coalesce(1).mapInArrow(_contract_edges, EDGE_SCHEMA), "classes"
        )
    nodes = edges.select(explode(array(*edges.columns)).alias("member")).distinct()
    components = with_components(nodes, "member", edges).select("member", "component")
    return stage_to_parquet(components.filter("member != component"), "classes")


def with_component(
    members: DataFrame, components: DataFrame, salt_by: str
) -> DataFrame:
    """Add each member's `component` from `components`, defaulting to its own `member` id."""
    joined = join_lookup(members, components, "member", [salt_by], "left")
    return joined.withColumn("component", coalesce("component", "member"))


def find_spanning_edges(members: DataFrame, link_predicate: LinkPredicate) -> DataFrame:
    """Return edges between `component`s that preserve the connectivity of the links in each tile.

    `members` must have its current `component` and the columns that `assign_tiles` and
    `link_predicate` read.
    """

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, TILE_KEYS):
            are_linked = link_predicate(batch)
            union_find = UnionFind(batch["component"].to_numpy())
            is_first = ~batch["second"].to_numpy(zero_copy_only=False)
            is_diagonal = (
                batch["first_block"].to_numpy() == batch["second_block"].to_numpy()
            )
            second_starts = offsets[:-1] + reduce_segments(
                np.add, is_first.astype(np.int64), offsets
            )

            # Iterate over the candidates of each first-block row, vectorized across all tiles.
            left = np.flatnonzero(is_first)
            tile = offsets_to_segment_ids(offsets)[left]
            right = np.where(is_diagonal[left], left + 1, second_starts[tile])
            end = offsets[tile + 1]
            while (in_bounds := right < end).any():
                left = left[in_bounds]
                right = right[in_bounds]
                end = end[in_bounds]
                disjoint = np.flatnonzero(
                    union_find.roots(left) != union_find.roots(right)
                )
                linked = disjoint[are_linked(left[disjoint], right[disjoint])]
                union_find.join(left[linked], right[linked])
                right = right + 1
            yield union_find.edges()

    return assign_tiles(members).mapInArrow(search_tiles, EDGE_SCHEMA)


def find_linked_components(
    members: DataFrame, link_predicate: LinkPredicate
) -> DataFrame:
    """Return the components that an all-pairs comparison within each group would produce.

    `members` must have `group`, `member` and `weight` (see `assign_tiles`), plus the columns that
    `link_predicate` reads. The output has the same format as `find_connected_components`.

    A group that fits in one block is resolved in a single tile. In a larger group, one block of
    pivots is first compared with all members, which connects most of a near-duplicate cluster.
    Only members outside the group's largest component are then compared with the others.
    """
    members = stage_to_parquet(members, "members")
    columns = [*members.columns, "component"]
    block_counts = members.groupBy("group").agg(ceil(F.sum("weight")).alias("blocks"))
    large_groups = stage_to_parquet(block_counts.filter("blocks > 1"), "crowded")
    with_blocks = join_lookup(members, large_groups, "group", ["member"], "left")
    is_pivot = pmod(F.hash("member"), coalesce("blocks", lit(1))) == 0

    singletons = with_blocks.withColumn("component", F.col("member"))
    components = find_connected_components(
        find_spanning_edges(
            singletons.select(*columns, is_pivot.alias("active")), link_predicate
        )
    )
    if large_groups.isEmpty():
        return components

    non_pivots = stage_to_parquet(
        with_component(with_blocks.filter(~is_pivot), components, "group"), "members"
    )
    component_sizes = non_pivots.groupBy("group", "component").count()
    largest = component_sizes.groupBy("group").agg(
        max_by("component", "count").alias("largest")
    )
    flagged = join_lookup(
        non_pivots, stage_to_parquet(largest, "largest"), "group", ["member"]
    ).select(*columns, (F.col("component") != F.col("largest")).alias("active"))
    return find_connected_components(
        components.union(find_spanning_edges(flagged, link_predicate))
    )
