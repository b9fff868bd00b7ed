"""Assign rows to shards by hierarchical weighted rendezvous hashing (CRUSH; Weil et al., 2006).

Each row is routed from the root to a region, a rack and a shard. At each level, every child draws
an exponentially distributed arrival time from a hash of the row's key, with the child's weight as
the rate, and the earliest child is selected. Draws are independent, so changing weights only moves
rows into or out of a subtree whose weight changed. Everything runs in the JVM.

A tree may have vacant shards, which count towards the weights but receive no rows. A subtree with
a vacant shard is delayed by the gap between its earliest shard and its earliest active shard. This
keeps the row distribution proportional to the active weights, and activating a vacant shard only
moves rows into that shard.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.rows import unique_column_name, with_row_ids
from halfstar.operators.ranking import with_row_number

LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A leaf of the placement tree. Rack and shard ids are unique across the whole tree."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    vacant: bool = False


def build_uniform_layout(
    n_shards: int, racks_per_region: int = 4, shards_per_rack: int = 4
) -> list[Shard]:
    """Fill racks and regions with equal-weight shards, padding the last region with vacant ones."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            shard_id // shards_per_region,
            shard_id // shards_per_rack,
            shard_id,
            vacant=shard_id >= n_shards,
        )
        for shard_id in range(
            math.ceil(n_shards / shards_per_region) * shards_per_region
        )
    ]


def assign_shards(
    df: DataFrame, layout: Iterable[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, determined only by ``key`` and the layout.

    Rows with equal keys, including null keys, go to the same shard. No shuffle is required.
    """
    tree = _PlacementTree(layout, F.col(key))
    parent = F.lit(0)
    for depth, level in enumerate(LEVELS):
        df = df.withColumn(level, tree.winner(depth, parent))
        parent = F.col(level)
    return df


def assign_slots(sharded: DataFrame, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``slot``, each row's contiguous zero-based index in its shard, sorted by ``order``.

    Nulls sort first and ties get consecutive slots. Each shard is processed by multiple tasks.
    """
    row_id_col = unique_column_name(sharded, "row")
    start_col = unique_column_name(sharded, "first")
    numbered = with_row_number(
        with_row_ids(sharded.drop("slot"), row_id_col),
        ["shard", *order, row_id_col],
        "slot",
    )
    shard_starts = F.broadcast(
        numbered.groupBy("shard").agg(F.min("slot").alias(start_col))
    )
    slots = numbered.join(shard_starts, "shard").withColumn(
        "slot", F.col("slot") - F.col(start_col)
    )
    return slots.drop(row_id_col, start_col)


def write_shards(
    sharded: DataFrame, path: str, order: Sequence[str] = ("doc_id",)
) -> None:
    """Write a new Parquet dataset partitioned by region, rack and shard, sorted by ``order``."""
    sharded.orderBy(*LEVELS, *order).write.partitionBy(*LEVELS).parquet(path)


class _PlacementTree:
    """Builds the placement column expressions for a layout. Nodes are keyed by (depth, id)."""

    def __init__(self, layout: Iterable[Shard], key: Column):
        self._key = key
        self._children = defaultdict(lambda: defaultdict(float))
        self._serving, self._with_vacancy = set(), set()
        parents = {}
        for leaf in layout:
            if leaf.weight <= 0:
                raise ValueError(f"shard {leaf.shard} needs a positive weight")
            path = (leaf.region, leaf.rack, leaf.shard)
            for depth, (parent, node_id) in enumerate(zip((0, *path), path)):
                if parents.setdefault((depth, node_id), parent) != parent:
                    raise ValueError(f"{LEVELS[depth]} {node_id} is in two places")
                self._children[depth, parent][node_id] += leaf.weight
                (self._with_vacancy if leaf.vacant else self._serving).add(
                    (depth, node_id)
                )
        if not self._serving:
            raise ValueError("at least one shard must be in service")

    def winner(self, depth: int, parent: Column) -> Column:
        """Return the id of the earliest-arriving child of ``parent`` that has an active shard."""
        map_entries = ", ".join(
            f"{parent_id}, array({', '.join(self._entries(depth, children))})"
            for (level, parent_id), children in self._children.items()
            if level == depth and self._entries(depth, children)
        )
        delayed_ids = sorted(
            n for level, n in self._serving & self._with_vacancy if level == depth
        )

        def compute_arrival(child: Column) -> Column:
            delays = (
                F.when(child.number == n, self._delay(depth, n)) for n in delayed_ids
            )
            arrival_time = self._draw(depth, child.number, child.weight) + F.coalesce(
                *delays, F.lit(0.0)
            )
            return F.struct(arrival_time.alias("time"), child.number.alias("number"))

        return F.array_min(
            F.transform(F.expr(f"map({map_entries})")[parent], compute_arrival)
        ).number

    def _entries(self, depth: int, children: dict[int, float]) -> list[str]:
        return [
            f"struct({node_id} AS number, {weight!r}D AS weight)"
            for node_id, weight in children.items()
            if (depth, node_id) in self._serving
        ]

    def _draw(self, depth: int, node_id: Column, weight: Column | float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(self._key, F.lit(depth), node_id), 12)
        return -F.log((bits + 0.5) / 2.0**52) / weight

    def _delay(self, depth: int, node_id: int) -> Column:
        """Return the time between a node's earliest shard and its earliest active shard."""
        if (depth, node_id) not in self._with_vacancy:
            return F.lit(0.0)
        children = self._children[depth + 1, node_id]
        draws = {
            n: self._draw(depth + 1, F.lit(n), weight) for n, weight in children.items()
        }
        active_ids = (n for n in children if (depth + 1, n) in self._serving)
        arrival_times = [draws[n] + self._delay(depth + 1, n) for n in active_ids]
        return F.array_min(F.array(*arrival_times)) - F.array_min(
            F.array(*draws.values())
        )
