"""Similarity self-join on MinHash signatures, using an inverted index with prefix filtering.

Each set (node) belongs to one posting list per (coordinate, value) of its signature. If two nodes
share T of K lists, they share one of the K - T + 1 shortest lists of either node: its prefix. Only
prefixes are indexed and merged. Long lists are skipped, and a pair's collisions on them are counted
from a copy of the signatures, stopping once too few coordinates remain to reach T (DivideSkip; Li,
Lu and Lu, 2008).

Lists are merged in tiles of bounded size. A short list is a single tile, while a hot (oversized)
list is split into blocks that are compared pairwise. Two kinds of node get their own blocks, which
need no comparison with blocks of the same kind:

- The *core* of a list is its largest group of nodes that are already known to be connected.
- An *aloof* node has so many unique shingles that it can only match a smaller set. Two such nodes
  cannot match, since each would have to be the smaller. This covers texts that fill a common
  template with different words, whose signatures often collide although no two are similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import distinct, list_array, lengths_to_offsets, run_start_mask
from halfstar.llm.batches import align_batches_to_groups
from halfstar.llm.minhash import MinHashConfig
from halfstar.operators.lookup import lookup
from halfstar.scratch import discard, materialize

BLOCK_NODES = 256
TILE_KEY_COLUMNS = ("list", "block", "other_block")
# A long text counts as several nodes toward the block size.
_NODE_LOAD_SQL = "1 + n_shingles / 4096"
# Each posting stores the preceding lists in its node's prefix. A pair that shares one of those is
# skipped on the current list, so it is evaluated roughly once rather than once per shared list.
_LOOKBACK = 4
_NO_EARLIER_LISTS = f"array_repeat(-1 - node, {_LOOKBACK})"
_SCOUTED_LISTS, _SCOUT_NODES = 3, 32
# A block's kind is a bitmask of these flags. Two blocks are compared only if they share no flag.
_CORE, _ALOOF, _KINDS = 1, 2, 4


class InvertedIndex:
    """Prefix index over a DataFrame of ``node``, ``key``, ``n_shingles`` and ``signature``."""

    def __init__(
        self, nodes: DataFrame, config: MinHashConfig, block_nodes: int = BLOCK_NODES
    ):
        self._similarity = config
        self._block_nodes = block_nodes
        exploded = _build_prefixes(nodes, config).selectExpr(
            "*", "posexplode(prefix) AS (rank, list)"
        )
        postings = exploded.selectExpr(
            "* EXCEPT (prefix, rank)",
            f"slice(concat({_NO_EARLIER_LISTS}, prefix), rank + 1, {_LOOKBACK}) AS earlier",
            f"rank >= size(prefix) - {_SCOUTED_LISTS} AS scouted",
        )
        self._postings = materialize(postings)
        list_loads = self._postings.groupBy("list").agg(
            F.expr(f"sum({_NODE_LOAD_SQL}) AS load"),
            F.expr("max_by(node, company) AS hub"),
        )
        self._crowded = materialize(list_loads.filter(F.col("load") > block_nodes))
        self.any_crowded = not self._crowded.isEmpty()

    def first_candidates(self) -> DataFrame:
        """Return pairs that reach the match threshold: all on short lists, a sample on hot lists.

        Each row is a ``node`` in a tile (`TILE_KEY_COLUMNS`), with its ``key``, ``component`` and
        ``partners`` in that tile.

        A few hot lists per node are probed in small random blocks, which takes linear time. Each
        list's hub is replicated to all its blocks. The hub is the most typical node, of which the
        others are likely edits. This is enough to connect most of a large near-duplicate cluster.
        """
        n_blocks = (
            f"int(coalesce(ceil(load / {min(self._block_nodes, _SCOUT_NODES)}), 1))"
        )
        all_blocks = F.expr(f"sequence(0, {n_blocks} - 1)")
        own_block = F.array(_random_block(n_blocks))
        block = F.explode(F.when(F.expr("node = hub"), all_blocks).otherwise(own_block))
        postings = lookup(self._postings, self._crowded, "list")
        tiled = postings.filter("hub IS NULL OR scouted OR node = hub").withColumn(
            "block", block
        )
        tile_columns = {
            "other_block": F.col("block"),
            "side": F.lit(0),
            "component": F.col("node"),
            "earlier": F.expr(f"if(hub IS NULL, earlier, {_NO_EARLIER_LISTS})"),
        }
        return self._merge(tiled.withColumns(tile_columns))

    def crowd(self) -> DataFrame:
        """Return the distinct ``node`` and ``key`` of every node on a hot list."""
        return self._crowded_postings().select("node", "key").distinct()

    def other_candidates(self, node_states: DataFrame) -> DataFrame:
        """Return pairs on hot lists that could still merge components, as in `first_candidates`.

        ``node_states`` has each ``node`` from `crowd` with its current ``component`` and
        ``largest_partner``, the maximum size of a node it could match in another component.
        """
        return self._merge(self._crowded_tiles(node_states))

    def release(self) -> None:
        """Discard the materialized posting lists."""
        discard(self._postings, self._crowded)

    def _crowded_postings(self) -> DataFrame:
        return lookup(self._postings, self._crowded, "list", "left_semi")

    def _crowded_tiles(self, node_states: DataFrame) -> DataFrame:
        needs_smaller = "largest_partner < n_shingles"
        postings = self._crowded_postings().join(node_states, "node")
        component_stats = postings.groupBy("list", "component").agg(
            F.expr(f"sum({_NODE_LOAD_SQL}) AS load"),
            F.expr(f"min(if({needs_smaller}, NULL, n_shingles)) AS least"),
        )
        list_stats = component_stats.groupBy("list").agg(
            F.expr("max(struct(load, component)).component AS core"),
            F.min("least").alias("least"),
        )
        # An aloof node can only match a non-aloof node within its size limit.
        eligible = lookup(postings, materialize(list_stats), "list").filter(
            "largest_partner >= least"
        )
        kind = F.expr(
            f"if(component = core, {_CORE}, 0) + if({needs_smaller}, {_ALOOF}, 0)"
        )
        eligible = materialize(eligible.withColumn("kind", kind))

        loads = (
            f"sum(if(kind = {kind}, {_NODE_LOAD_SQL}, 0))" for kind in range(_KINDS)
        )
        n_blocks = F.array(
            *(F.expr(f"int(ceil({load} / {self._block_nodes}))") for load in loads)
        )
        block_counts = materialize(
            eligible.groupBy("list").agg(n_blocks.alias("n_blocks"))
        )
        kind_pairs = lookup(eligible, block_counts, "list").selectExpr(
            "*", "posexplode(n_blocks) AS (faced, n)"
        )
        tiles = kind_pairs.filter("n > 0 AND kind & faced = 0").select(
            "*",
            (_random_block("n_blocks[kind]") * _KINDS + F.col("kind")).alias("side"),
            F.expr(f"explode(sequence(faced, {_KINDS} * n - 1, {_KINDS})) AS met"),
        )
        block_columns = {
            "block": F.least("side", "met"),
            "other_block": F.greatest("side", "met"),
        }
        return tiles.withColumns(block_columns)

    def _merge(self, tiles: DataFrame) -> DataFrame:
        config = self._similarity
        output_columns = [*TILE_KEY_COLUMNS, "node", "key", "component"]

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for postings in align_batches_to_groups(batches, TILE_KEY_COLUMNS):
                left, right = _find_candidate_pairs(postings, config)
                matched_rows = distinct(np.append(left, right))
                partner_ids = postings["node"].to_numpy()[right[np.argsort(left)]]
                counts = np.bincount(left, minlength=len(postings))[matched_rows]
                partners = list_array(lengths_to_offsets(counts), partner_ids)
                result = (
                    postings.select(output_columns)
                    .take(matched_rows)
                    .append_column("partners", partners)
                )
                yield from result.to_batches()

        rows = tiles.select(
            *output_columns, "side", "n_shingles", "earlier", "short_signature"
        )
        schema = f"{tiles.select(output_columns).schema.toNullable().toDDL()}, partners array<bigint>"
        return (
            rows.repartition(*TILE_KEY_COLUMNS)
            .sortWithinPartitions(*TILE_KEY_COLUMNS, "node")
            .mapInArrow(merge_partition, schema)
        )


def _random_block(n_blocks: str) -> Column:
    return F.expr(f"int(pmod(xxhash64(list, node), {n_blocks}))")


def _build_prefixes(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Build each node's ``prefix``, shortest list first, excluding singleton lists.

    Nodes that share too few lists to reach the threshold are dropped. ``company`` is the sum of
    the log lengths of the lists in the prefix.
    """
    exploded = nodes.selectExpr("node", "posexplode(signature) AS (coordinate, value)")
    postings = exploded.selectExpr(
        "node", "shiftleft(bigint(coordinate), 32) + value AS list"
    )
    shared_lists = materialize(postings.groupBy("list").count().filter("count > 1"))
    # Break ties by coordinate, so all nodes order the lists consistently.
    by_length = F.expr("sort_array(collect_list(struct(count, list))) AS lists")
    ordered = (
        lookup(postings, shared_lists, "list", "inner").groupBy("node").agg(by_length)
    )
    n_skipped = config.min_collisions - 1
    shortest_lists = ordered.filter(f"size(lists) > {n_skipped}").selectExpr(
        "node", f"slice(lists, 1, size(lists) - {n_skipped}) AS lists"
    )
    hub_score = (
        "aggregate(lists.count, 0D, (total, count) -> total + ln(count)) AS company"
    )
    prefixes = shortest_lists.selectExpr("node", "lists.list AS prefix", hub_score)
    return nodes.select("node", "key", "n_shingles", "short_signature").join(
        prefixes, "node"
    )


def _find_candidate_pairs(
    postings: pa.Table, config: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that reach the match threshold, given complete, sorted tiles."""
    list_ids, block, other_block, side, component, size = (
        postings[name].to_numpy()
        for name in (*TILE_KEY_COLUMNS, "side", "component", "n_shingles")
    )
    tile_ids = np.append(np.cumsum(run_start_mask(list_ids, block, other_block)), 0)
    is_diagonal = block == other_block
    earlier_lists = (
        postings["earlier"].combine_chunks().flatten().to_numpy().reshape(-1, _LOOKBACK)
    )
    signatures = np.frombuffer(
        b"".join(postings["short_signature"].to_numpy()), np.uint8
    )
    signatures = signatures.reshape(len(postings), config.coordinates)

    def is_eligible_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        smaller = np.minimum(size[a], size[b])
        larger = np.maximum(size[a], size[b])
        comparable = (is_diagonal[a] | (side[a] != side[b])) & (
            component[a] != component[b]
        )
        return comparable & (100 * smaller >= config.min_percent * larger)

    def shares_no_earlier_list(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return ~(earlier_lists[a][:, :, None] == earlier_lists[b][:, None, :]).any(
            axis=(1, 2)
        )

    pairs, rows = [], np.arange(len(postings))
    for offset in count(1):
        rows = rows[tile_ids[rows + offset] == tile_ids[rows]]
        left = rows[is_eligible_pair(rows, rows + offset)]
        left = left[shares_no_earlier_list(left, left + offset)]
        mismatch_budget = np.full(len(left), config.coordinates - config.min_collisions)
        for chunk in np.array_split(signatures, 2, axis=1):
            mismatch_budget -= np.count_nonzero(
                chunk[left] != chunk[left + offset], axis=1
            )
            left = left[mismatch_budget >= 0]
            mismatch_budget = mismatch_budget[mismatch_budget >= 0]
        pairs.append(np.stack([left, left + offset]))
        if not len(rows):
            return tuple(np.concatenate(pairs, axis=1))
