"""Aggregate per-bundle partial counts by key and give each bundle the counts from all others.

A bundle's partial counts have one row per key ``shard``, with arrays of the keys, their ``slot``
and their ``count``. Keys are unique within a bundle, so even a hot key has one entry per bundle.

Spark takes ten times as long to process a row as an array element. Up to `MAX_SHARDS` (a few
hundred GB of text), the arrays are therefore shuffled intact and a task aggregates one shard at a
time. Beyond that, the arrays would be too short to help and a hot key's entries would not fit in
memory. They are then exploded, summed by Spark with partial aggregation, and joined to their totals
with hot keys salted. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    list_array,
    lengths_to_offsets,
    pack_ints,
    stable_argsort,
    run_start_mask,
)
from halfstar.operators.lookup import lookup
from halfstar.scratch import discard, materialize

MAX_SHARDS = 1 << 16
_EXTERNAL_COUNTS_SCHEMA = "bundle bigint, slot array<int>, elsewhere array<bigint>"


def partial_counts_schema(key_cols: Sequence[str]) -> str:
    key_fields = ", ".join(f"{name} array<bigint>" for name in key_cols)
    return (
        f"bundle bigint, shard bigint, {key_fields}, slot array<int>, count array<int>"
    )


def to_partial_count_rows(
    bundle_id: int,
    partial_counts: Mapping[str, np.ndarray],
    key_cols: Sequence[str],
    n_shards: int,
) -> pa.RecordBatch:
    """Convert a bundle's partial counts to one row per shard, matching `partial_counts_schema`."""
    shard_ids = (
        partial_counts[key_cols[0]].view(np.int64) % min(n_shards, MAX_SHARDS)
    ).astype(np.uint16)
    order = np.argsort(shard_ids, kind="stable")
    shard_sizes = np.bincount(shard_ids)
    used_shards = np.flatnonzero(shard_sizes)
    dtypes = dict.fromkeys(key_cols, np.int64) | {"slot": np.int32, "count": np.int32}
    arrays = {
        name: list_array(
            lengths_to_offsets(shard_sizes[used_shards]),
            partial_counts[name].astype(dtype)[order],
        )
        for name, dtype in dtypes.items()
    }
    return pa.record_batch(
        {"bundle": np.full(len(used_shards), bundle_id), "shard": used_shards, **arrays}
    )


def lookup_external_counts(
    counts_df: DataFrame,
    key_cols: Sequence[str],
    n_shards: int,
    filter_df: DataFrame | None,
) -> DataFrame:
    """Return, per ``bundle``, the slots whose keys occur in other bundles and their counts there.

    Both are packed: the counts in ``counts`` and the delta-encoded slots in ``gaps``. If given,
    ``filter_df`` lists the values of the first key column to include. The result is a scratch table.
    """
    if n_shards <= MAX_SHARDS:
        return _materialize_by_bundle(
            _sum_by_shard(counts_df, key_cols, filter_df, n_shards)
        )
    exploded_df = materialize(
        counts_df.select("bundle", F.inline(F.arrays_zip(*key_cols, "slot", "count")))
    )
    totals_df = materialize(_sum_shared_keys(exploded_df, key_cols, filter_df))
    joined_df = lookup(exploded_df, totals_df, key_cols, "inner")
    result_df = _materialize_by_bundle(
        joined_df.selectExpr("bundle", "slot", "total - count AS elsewhere")
    )
    discard(exploded_df, totals_df)
    return result_df


def _materialize_by_bundle(answers: DataFrame) -> DataFrame:
    schema = "bundle bigint, gaps binary, counts binary"
    return materialize(
        answers.groupBy("bundle").applyInArrow(_pack_external_counts, schema)
    )


def _sum_shared_keys(
    exploded_df: DataFrame, key_cols: Sequence[str], filter_df: DataFrame | None
) -> DataFrame:
    """Return the ``total`` count of each key that occurs in more than one bundle."""
    totals_df = exploded_df.groupBy(*key_cols).agg(
        F.sum("count").alias("total"), F.count("*").alias("bundles")
    )
    shared_df = totals_df.filter("bundles > 1").drop("bundles")
    return (
        shared_df
        if filter_df is None
        else shared_df.join(filter_df.distinct(), key_cols[0], "left_semi")
    )


def _sum_by_shard(
    counts_df: DataFrame,
    key_cols: Sequence[str],
    filter_df: DataFrame | None,
    n_shards: int,
) -> DataFrame:
    def aggregate_shard(shard: pa.Table, allowed_keys: pa.Table | None) -> pa.Table:
        key_arrays = [_flatten_to_numpy(shard[name]) for name in key_cols]
        counts = _flatten_to_numpy(shard["count"])
        order = (
            np.lexsort(key_arrays)
            if len(key_cols) > 1
            else stable_argsort(key_arrays[0].view(np.uint64))
        )
        group_starts = np.flatnonzero(
            run_start_mask(*(column[order] for column in key_arrays))
        )
        group_sizes = np.diff(group_starts, append=len(order))
        is_selected = group_sizes > 1
        if allowed_keys is not None:
            is_allowed = pc.is_in(
                key_arrays[0][order[group_starts[is_selected]]],
                allowed_keys[key_cols[0]].combine_chunks(),
            )
            is_selected[is_selected] = is_allowed.to_numpy(zero_copy_only=False)

        totals = np.empty(len(order), np.int64)
        group_sums = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
        totals[order] = np.repeat(np.where(is_selected, group_sums, -1), group_sizes)
        selected_indices = np.flatnonzero(totals >= 0)
        offsets = np.searchsorted(
            selected_indices,
            lengths_to_offsets(pc.list_value_length(shard["slot"]).to_numpy()),
        )
        columns = {
            "slot": _flatten_to_numpy(shard["slot"]),
            "elsewhere": totals - counts,
        }
        arrays = {
            name: list_array(offsets, column[selected_indices])
            for name, column in columns.items()
        }
        return pa.table({"bundle": shard["bundle"], **arrays})

    counts_by_shard = counts_df.groupBy("shard")
    if filter_df is None:
        return counts_by_shard.applyInArrow(
            lambda shard: aggregate_shard(shard, None), _EXTERNAL_COUNTS_SCHEMA
        )
    filter_by_shard = filter_df.withColumn(
        "shard", F.pmod(key_cols[0], F.lit(n_shards))
    ).groupBy("shard")
    return counts_by_shard.cogroup(filter_by_shard).applyInArrow(
        aggregate_shard, _EXTERNAL_COUNTS_SCHEMA
    )


def _pack_external_counts(answers: pa.Table) -> pa.Table:
    slots = _flatten_to_numpy(answers["slot"])
    counts = _flatten_to_numpy(answers["elsewhere"])
    order = stable_argsort(slots)
    slot_deltas = pack_ints(np.diff(slots[order], prepend=0))
    counts = pack_ints(counts[order])
    return pa.table(
        {"bundle": answers["bundle"][:1], "gaps": [slot_deltas], "counts": [counts]}
    )


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(column) if pa.types.is_list(column.type) else column
    ).to_numpy()
