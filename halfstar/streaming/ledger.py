"""A merge-on-read table that supports streaming inserts and deletes caused by late events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.scratch import materialize
from halfstar.sources.store import Version
from halfstar.streaming.runner import Update

_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class ChangelogTable:
    """Appends rows to the table ``name`` and the ``key`` of deleted rows to a tombstone table.

    Each batch writes only its changes. The table is compacted once more than a quarter of its rows
    are deleted. ``cluster_by`` is the key column that reads usually filter on.
    """

    name: str
    key: Sequence[str]
    cluster_by: str

    @property
    def _withdrawn(self) -> str:
        return f"{self.name}_withdrawn"

    def read(
        self,
        version: Version,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the non-deleted rows. ``key_filter`` optionally filters them on key columns."""
        df = key_filter(version.read(self.name))
        if not version.notes[f"n_{self._withdrawn}"]:
            return df
        tombstones = key_filter(version.read(self._withdrawn))
        return df.join(tombstones, list(self.key), "left_anti").select(*df.columns)

    def start(self, df: DataFrame) -> Update:
        """Return an update that initializes or overwrites the table with ``df``."""
        clustered = materialize(df.orderBy(self.cluster_by))
        tables = {
            self.name: clustered,
            self._withdrawn: clustered.select(*self.key).limit(0),
        }
        notes = {f"n_{self.name}": clustered.count(), f"n_{self._withdrawn}": 0}
        return Update(tables, notes=notes, scratch=[clustered])

    def change(
        self, previous: Version, inserts: DataFrame, deletes: DataFrame
    ) -> Update:
        """Return an update that inserts rows with new keys and deletes existing rows."""
        changes = {self.name: inserts, self._withdrawn: deletes.select(*self.key)}
        tables = {name: materialize(df) for name, df in changes.items()}
        notes = {
            f"n_{name}": previous.notes[f"n_{name}"] + tables[name].count()
            for name in tables
        }
        cleanup = Update(scratch=list(tables.values()))
        if (
            notes[f"n_{self._withdrawn}"]
            <= _COMPACTION_THRESHOLD * notes[f"n_{self.name}"]
        ):
            cluster_by = dict.fromkeys(tables, self.cluster_by)
            return Update(append=tables, notes=notes, cluster_by=cluster_by) | cleanup
        live_rows = self.read(previous).join(
            tables[self._withdrawn], list(self.key), "left_anti"
        )
        return self.start(tables[self.name].unionByName(live_rows)) | cleanup
