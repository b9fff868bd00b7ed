"""Block-partitioned ratings for iterative model fitting.

Each iteration joins a lookup table on one key of the ratings and aggregates by the other. A plain
join and aggregate would shuffle the ratings every time. Here they are shuffled once, into blocks
that hold all rows of their keys, and an iteration moves only the lookup table: it is broadcast if
it fits in memory, and otherwise each of its rows is routed to just the blocks that need it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import literal_array_element
from halfstar.operators.combine import union_tables
from halfstar.operators.lookup import (
    estimate_broadcast_bytes,
    broadcast_memory_budget,
    lookup,
)
from halfstar.operators.spreading import is_hot
from halfstar.scratch import (
    configured,
    discard,
    is_broadcastable,
    materialize,
    materialize_bucketed,
)

# Use small blocks with a broadcast lookup table, and large ones when each needs a copy of its rows.
_SMALL_BLOCK_ROWS = 1_000_000
_LARGE_BLOCK_ROWS = 64_000_000

# Let joins reuse the blocks' bucketing and sort order. These settings don't affect results.
_COLOCATED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

BlockAggregator = Callable[[DataFrame, list[str]], DataFrame]


class RatingBlocks:
    """Up to ``n_rows`` ratings, partitioned to be joined on ``join_key`` and aggregated by ``key``.

    The first call to `summarize` materializes the blocks, sized for its lookup table. Later lookup
    tables should be no larger.
    """

    def __init__(self, rows: DataFrame, key: str, join_key: str, n_rows: int):
        self._rows = rows
        self._key = key
        self._other = join_key
        self._n_rows = n_rows
        self._blocks: DataFrame | None = None
        self._routes: dict[str, DataFrame] = {}
        self._n_blocks = 0
        self._broadcasts = self._has_hot_keys = False

    def summarize(
        self,
        lookup_df: DataFrame,
        aggregator: BlockAggregator,
        key_lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Materialize ``aggregator(rows, grouping columns)`` as a scratch table.

        The rows are first joined to ``lookup_df`` on ``join_key`` and, if given, to
        ``key_lookup_df`` on ``key``.
        """
        if is_broadcastable(self._rows):
            rows = (
                self._rows
                if key_lookup_df is None
                else lookup(self._rows, key_lookup_df, self._key)
            )
            return materialize(
                aggregator(lookup(rows, lookup_df, self._other), [self._key])
            )
        if self._blocks is None:
            self._store(lookup_df)

        if self._broadcasts:
            rows = self._blocks.join(F.broadcast(lookup_df), self._other, "left")
        else:
            rows = self._join_routed(self._blocks, lookup_df, self._other, "merge")
        if key_lookup_df is not None:
            rows = self._join_routed(rows, key_lookup_df, self._key, "shuffle_hash")
        aggregates = [
            aggregator(rows.filter("_hot = 0"), ["_block", self._key]).drop("_block")
        ]
        if self._has_hot_keys:
            aggregates.append(aggregator(rows.filter("_hot = 1"), [self._key]))
        with configured(rows.sparkSession, _COLOCATED_JOIN_CONF):
            return materialize(union_tables(aggregates))

    def discard(self) -> None:
        """Release the materialized blocks. The results of `summarize` remain valid."""
        if self._blocks is not None:
            discard(self._blocks, *self._routes.values())
        self._blocks, self._routes = None, {}

    def _store(self, lookup_df: DataFrame) -> None:
        spark = lookup_df.sparkSession
        parallelism = spark.sparkContext.defaultParallelism
        self._broadcasts = estimate_broadcast_bytes(
            lookup_df
        ) <= broadcast_memory_budget(spark)
        if self._broadcasts:
            n_blocks = max(parallelism, math.ceil(self._n_rows / _SMALL_BLOCK_ROWS))
        else:
            n_blocks = math.ceil(max(parallelism / 2, self._n_rows / _LARGE_BLOCK_ROWS))
        self._n_blocks = n_blocks

        # Hot keys are salted across all blocks, so their partial aggregates need a shuffle.
        is_hot_key = is_hot(self._rows, self._key)
        self._has_hot_keys = is_hot_key is not None
        flagged_df = self._rows.withColumn(
            "_hot", F.lit(0) if is_hot_key is None else is_hot_key.cast("int")
        )
        salt_expr = f"bigint(hash({self._other})) + spark_partition_id()"
        block_id = self._block(
            f"if(_hot = 1, {salt_expr}, xxhash64({self._key}))", n_blocks
        )
        self._blocks = materialize_bucketed(
            flagged_df.withColumn("_block", block_id),
            n_blocks,
            "_block",
            self._other,
            "_hot",
        )

    def _block(self, hash_expr: str, n_blocks: int) -> Column:
        """Map ``hash_expr`` to a block ID. IDs are chosen so that no two hash to the same bucket."""
        candidate_ids = self._rows.sparkSession.range(
            0, 32 * n_blocks, 1, 1
        ).selectExpr("int(id) AS name")
        id_by_bucket = candidate_ids.groupBy(
            F.pmod(F.hash("name"), F.lit(n_blocks))
        ).agg(F.min("name"))
        block_ids = sorted(block_id for _, block_id in id_by_bucket.collect())
        return literal_array_element(
            block_ids, f"int(pmod({hash_expr}, {len(block_ids)}))", "int"
        )

    def _join_routed(
        self, rows: DataFrame, lookup_df: DataFrame, key: str, join_hint: str
    ) -> DataFrame:
        if key not in self._routes:
            self._routes[key] = materialize(
                self._blocks.select("_block", key).distinct()
            )
        routed_df = (
            self._routes[key].join(lookup_df, key).repartition(self._n_blocks, "_block")
        )
        return rows.join(routed_df.hint(join_hint), ["_block", key], "left")
