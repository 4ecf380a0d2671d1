"""Cluster items that share a blocking key and pass an exact check, without all-pairs comparison.

Blocking keys come from the similarity method, e.g. a rare shingle or a MinHash band. Millions of
near-duplicates can share one key, but connecting them into a component takes only one edge each.

1. Each item is compared with one hub: the most central item it shares a key with.
2. A key is resolved if all its items are now in one component. Each unresolved key is assigned to
   its host, the component containing the most items with that key. Items outside the host
   (``is_guest``) are then compared with all the others.

Any two items that share a key are therefore either connected or compared, so the components are
exactly those of all matching pairs. Comparisons run in bounded-size tiles regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from reachcast.llm.components import connected_components
from reachcast.llm.corpus import (
    arrow_schema,
    repartition_for_compute,
    num_shuffle_partitions,
    aggregate_for_skew_join,
    with_group_aggregates,
)
from reachcast.llm.words import equal_run_bounds, from_list_array
from reachcast.llm.workspace import Save

_LINKS_SCHEMA = "a bigint, b bigint, similarity double"
_ASSIGNMENTS_PER_BATCH = 256
_MIN_ITEMS = 64

# Tile cost is quadratic in the item count, so this overhead is added to each item's size.
_ITEM_OVERHEAD = 200


@dataclass(frozen=True)
class Tile:
    """A batch of items to compare.

    Item ``i`` has the values ``values[bounds[i]:bounds[i + 1]]`` and an unfiltered size of
    ``sizes[i]``. If ``joins_components`` is set, pairs that are already connected are skipped.
    """

    values: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray
    components: np.ndarray
    asks: np.ndarray
    is_indexed: np.ndarray
    joins_components: bool

    def queries(self) -> list[int]:
        """Return the indices of the query items."""
        return np.flatnonzero(self.asks).tolist()

    def partners(self, query: int) -> np.ndarray:
        """Return a mask of the items that still need to be compared with the query."""
        is_candidate = self.is_indexed & (self.components != self.components[query])
        if self.is_indexed[query]:
            is_candidate[:query] &= ~self.asks[:query]
        return is_candidate

    def link(self, query: int, other: int) -> np.ndarray:
        """Record a match and return the indices of the items the query can now skip."""
        if not self.joins_components:
            return np.array([other])
        merged_items = np.flatnonzero(self.components == self.components[other])
        self.components[merged_items] = self.components[query]
        return merged_items


Matcher = Callable[[Tile], Iterable[tuple[int, int, float]]]


@dataclass(frozen=True)
class Linker:
    """Finds matches among staged ``items`` with columns ``(node, centrality, keys, size, values)``.

    ``centrality`` selects the hubs, which affects performance but never the result.
    ``matcher`` yields ``(query, item, similarity)`` for the matching pairs in a tile, and calls
    :meth:`Tile.link` on each. A tile holds up to about ``tile_values`` values per side.
    """

    items: DataFrame
    matcher: Matcher
    save: Save
    tile_values: int = 200_000

    def components(self) -> DataFrame:
        """Return ``(node, root)`` for every item except the smallest in each component."""
        hub_components = connected_components(
            self._compare(self._around_hubs(), True), self.save
        )
        unresolved = self.save(self._around_hosts(hub_components))
        if unresolved.isEmpty():
            return hub_components
        edges = self._compare(unresolved, True).select("a", "b").union(hub_components)
        return connected_components(edges, self.save)

    def pairs(self) -> DataFrame:
        """Return ``(a, b, similarity)`` with ``a < b`` for each matching pair that shares a key."""
        empty_roots = self.items.select("node", col("node").alias("root")).limit(0)
        return self._compare(
            self.save(self._around_hosts(empty_roots)), False
        ).distinct()

    def _around_hubs(self) -> DataFrame:
        postings = self.items.select(explode("keys").alias("key"), "node", "centrality")
        most_central = max_by("node", "centrality")
        hubs = aggregate_for_skew_join(
            postings, ["key"], node=most_central, centrality=F.max("centrality")
        )
        assignments = postings.select("key", col("node").alias("follower")).join(
            hubs, "key"
        )
        assignments = assignments.where("follower <> node").groupBy("follower")
        assignments = assignments.agg(most_central.alias("block"))
        members = assignments.select(
            "block", explode(array("follower", "block")).alias("node")
        )
        member_columns = {
            "component": col("node"),
            "is_guest": col("node") == col("block"),
        }
        return self.save(members.distinct().withColumns(member_columns))

    def _around_hosts(self, roots: DataFrame) -> DataFrame:
        labeled_items = self.items.select("node", "keys").join(roots, "node", "left")
        labeled_items = labeled_items.withColumn("component", coalesce("root", "node"))
        postings = labeled_items.select(
            explode("keys").alias("key"), "node", "component"
        )
        component_counts = postings.groupBy("key", "component").count()
        largest_component = max_by("component", struct("count", "component"))
        key_stats = aggregate_for_skew_join(
            component_counts, ["key"], block=largest_component, n_components=count("*")
        )
        members = postings.join(key_stats.where("n_components > 1"), "key")
        members = members.select("block", "node", "component").distinct()
        return members.withColumn("is_guest", col("component") != col("block"))

    def _compare(self, members: DataFrame, joins_components: bool) -> DataFrame:
        """Compare each block's query items (``is_guest``) with all of its members.

        Each block is split into a tile grid, with queries partitioned by row and members by column.
        """
        sized_members = members.join(self.items.select("node", "size"), "node")
        item_cost = col("size") + _ITEM_OVERHEAD
        query_cost = when(col("is_guest"), item_cost)

        # Larger tiles reduce replication, but a large block should still spread across all tasks.
        tile_size = sqrt(
            F.sum(query_cost) / num_shuffle_partitions(members) * F.sum(item_cost)
        )
        tile_size = least(
            greatest(tile_size, _MIN_ITEMS * avg(item_cost)), lit(self.tile_values)
        )

        def count_splits(cost: Column) -> Column:
            return least(ceil(F.sum(cost) / tile_size), count(cost))

        grid = with_group_aggregates(
            sized_members,
            ["block"],
            n_rows=count_splits(query_cost),
            n_columns=count_splits(item_cost),
        )
        assignments = _replicate_to_tiles(
            grid.join(self.items.select("node", "values"), "node")
        )
        matcher = self.matcher
        schema = arrow_schema(_LINKS_SCHEMA)

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _align_batches_to_tiles(batches):
                edges = [
                    (*sorted(tile.nodes[[query, other]].tolist()), similarity)
                    for tile in _iter_tiles(table, joins_components)
                    for query, other, similarity in matcher(tile)
                ]
                if edges:
                    yield pa.record_batch(
                        [*map(list, zip(*edges, strict=True))], schema
                    )

        tiles = assignments.repartition("tile").sortWithinPartitions("tile", "node")
        return tiles.mapInArrow(match_partition, _LINKS_SCHEMA)


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each item down its grid column for indexing, and each query across its grid row.

    The hub of a large group is assigned to many tiles, so assignments are batched and repartitioned
    before the final explode to avoid skew.
    """
    replica_index = col("seat")
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    last_index = n_rows - 1 + when(col("is_guest"), n_columns - 1).otherwise(0)
    batches = members.withColumn(
        "lot", explode(sequence(lit(0), last_index, lit(_ASSIGNMENTS_PER_BATCH)))
    )
    batch_range = sequence(
        "lot", least(col("lot") + _ASSIGNMENTS_PER_BATCH - 1, last_index)
    )
    assignments = repartition_for_compute(batches, "node", "lot").withColumn(
        "seat", explode(batch_range)
    )

    hashed_row = pmod(xxhash64("node", lit(0)), n_rows)
    hashed_column = pmod(xxhash64("node", lit(1)), n_columns)
    row = when(replica_index < n_rows, replica_index).otherwise(hashed_row)
    column = (hashed_column + greatest(replica_index - n_rows + 1, lit(0))) % n_columns
    return assignments.select(
        *("node", "component", "size", "values"),
        xxhash64("block", row, column).alias("tile"),
        (col("is_guest") & (row == hashed_row)).alias("asks"),
        (replica_index < n_rows).alias("is_indexed"),
    )


def _align_batches_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile spans a batch boundary."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_tile_start = equal_run_bounds(table["tile"].to_numpy())[-2]
        pending = table[last_tile_start:].to_batches()
        if last_tile_start:
            yield table[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)


def _iter_tiles(table: pa.Table, joins_components: bool) -> Iterator[Tile]:
    values, bounds = from_list_array(table["values"])
    names = ("size", "node", "component", "asks", "is_indexed")
    columns = [table[name].to_numpy().copy() for name in names]
    for start, end in pairwise(equal_run_bounds(table["tile"].to_numpy()).tolist()):
        tile_values = values[bounds[start] : bounds[end]]
        tile_bounds = bounds[start : end + 1]
        tile_columns = (column[start:end] for column in columns)
        yield Tile(
            tile_values, tile_bounds - bounds[start], *tile_columns, joins_components
        )
