"""Deduplication and upserts by key, for DataFrames and stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.scratch import is_broadcastable
from halfstar.sources.store import Store, Version


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``precedence`` values; nulls rank lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per hot key.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *precedence)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*precedence, *value_columns)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Merge ``updates_df`` into ``target_df``, which must have unique, non-null keys.

    If the updated keys are small enough to broadcast, unmatched target rows are not shuffled.
    """
    update_keys_df = updates_df.select(*keys)
    if not is_broadcastable(update_keys_df):
        return get_latest_per_key(target_df.unionByName(updates_df), keys, precedence)
    candidates_df = target_df.join(update_keys_df, list(keys), "left_semi").unionByName(
        updates_df
    )
    unmatched_df = target_df.join(update_keys_df, list(keys), "left_anti")
    return unmatched_df.unionByName(
        get_latest_per_key(candidates_df, keys, precedence)
    ).select(*target_df.columns)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row per key.

    Batches are upserted into a ``recent`` side table, so merge cost scales with the changes rather
    than the full table. `compact` merges them into the base table ``rows``. Conflicts are resolved
    by value, so merges are idempotent and independent of batch order.
    """

    store: Store
    keys: Sequence[str]
    precedence: Sequence[str]

    def create_if_missing(self, df: DataFrame) -> None:
        """Create the table from ``df``, which must have unique keys, unless it already exists."""
        if self.store.latest() is None:
            self.store.publish({"rows": df}, notes={"has_recent": False})

    def merge(self, batch_df: DataFrame, **notes: Any) -> None:
        """Atomically upsert a batch and record ``notes``. A failure leaves the table unchanged."""
        version = self.store.current()
        if version.notes["has_recent"]:
            batch_df = version.read("recent").unionByName(batch_df)
        recent_df = get_latest_per_key(batch_df, self.keys, self.precedence)
        self.store.publish({"recent": recent_df}, notes={**notes, "has_recent": True})

    def read(self) -> DataFrame:
        """Return the current snapshot, with all merged batches applied."""
        return self._resolve(self.store.current())

    def compact(self) -> None:
        """Rewrite the base table with all merged batches applied, so that reads are a plain scan."""
        version = self.store.current()
        if version.notes["has_recent"]:
            self.store.publish(
                {"rows": self._resolve(version)}, notes={"has_recent": False}
            )

    def _resolve(self, version: Version) -> DataFrame:
        base_df = version.read("rows")
        if not version.notes["has_recent"]:
            return base_df
        return upsert(base_df, version.read("recent"), self.keys, self.precedence)
