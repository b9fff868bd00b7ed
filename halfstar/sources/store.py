"""Versioned table storage with atomic multi-table commits.

Every write goes to a new Parquet directory, called a part. A small manifest, written last, lists
the parts that make up a version::

    <root>/<table>/v000002-<id>/part-*.parquet
    <root>/_versions/000002.json

An interrupted job leaves no manifest, so readers keep seeing the previous version and the job is
safe to rerun. Nothing is overwritten or deleted. Concurrent writers are not supported.

Appends use tiered compaction: eight appends merge into one part, eight of those into another, and
so on. After a million appends, a table has under fifty parts and each row has had up to six
rewrites.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.files import HadoopPath
from halfstar.parallel import map_concurrently
from halfstar.scratch import new_scratch_path

_MERGE_FACTOR = 8


@dataclass(frozen=True)
class Version:
    """A snapshot of a store: its tables and the writer's metadata (``notes``)."""

    store: Store
    number: int
    tables: Mapping[str, Mapping[str, Any]]
    notes: Mapping[str, Any]

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet directories."""
        return [f"{self.store.root}/{part}" for part in self.tables[name]["parts"]]

    def locate(self, key: str) -> str:
        """Resolve the relative path in ``notes[key]`` against the store root."""
        return f"{self.store.root}/{self.notes[key]}"

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version, using its stored schema."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.store.spark.read.schema(schema).parquet(*self.paths(name))


class Store:
    """A directory of versioned tables. ``root`` defaults to a new path in shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")

    def child(self, name: str) -> Store:
        """Return an independently versioned store in a subdirectory."""
        return Store(self.spark, f"{self.root}/{name}")

    def new_part(self, name: str) -> str:
        """Return a unique path, relative to the root, for output that isn't a Parquet table.

        Write the output first, then record the path in a version's ``notes`` for `Version.locate`.
        """
        return f"{name}/{uuid.uuid4().hex}"

    def version(self, number: int) -> Version:
        """Load a version by its 1-based number."""
        return Version(self, number, **json.loads(self._manifest(number).read_text()))

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if the store is empty."""
        # Version numbers are contiguous, so exponential search avoids listing a stream's history.
        upper = 1
        while self._manifest(upper).exists():
            upper *= 2
        num_versions = bisect_left(
            range(1, upper),
            True,
            lo=upper // 2,
            key=lambda n: not self._manifest(n).exists(),
        )
        return self.version(num_versions) if num_versions else None

    def current(self) -> Version:
        """Return the latest committed version, raising FileNotFoundError if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
        check: Callable[[Version], None] | None = None,
        cluster_by: Mapping[str, str] | None = None,
    ) -> Version:
        """Commit a new version. Tables and notes that aren't specified carry over unchanged.

        ``check`` validates the written tables before readers see them; raising aborts the commit.
        ``cluster_by`` maps an appended table to the column its rows are sorted by during
        compaction.
        """
        append, cluster_by = append or {}, cluster_by or {}
        updates = {**(replace or {}), **append}
        previous = self.latest() or Version(self, 0, {}, {})
        number = previous.number + 1
        version_dir = f"v{number:06d}-{uuid.uuid4().hex[:8]}"

        def write_table(name: str) -> dict[str, Any]:
            df, parts, append_counts = updates[name], [], []
            if name in append and name in previous.tables:
                parts = previous.tables[name]["parts"]
                append_counts = previous.tables[name].get("appends", [1] * len(parts))
            num_retained = _count_parts_to_keep(append_counts)
            if num_retained < len(parts):
                paths_to_compact = previous.paths(name)[num_retained:]
                df = (
                    self.spark.read.schema(df.schema)
                    .parquet(*paths_to_compact)
                    .union(df)
                )
                df = df.orderBy(cluster_by[name]) if name in cluster_by else df
            df.write.parquet(f"{self.root}/{name}/{version_dir}")
            return {
                "schema": df.schema.jsonValue(),
                "parts": [*parts[:num_retained], f"{name}/{version_dir}"],
                "appends": [
                    *append_counts[:num_retained],
                    sum(append_counts[num_retained:]) + 1,
                ],
            }

        table_entries = dict(
            zip(updates, map_concurrently(self.spark, write_table, updates))
        )
        manifest = {
            "tables": {**previous.tables, **table_entries},
            "notes": {**previous.notes, **(notes or {})},
        }
        version = Version(self, number, **manifest)
        if check:
            check(version)
        self._manifest(number).create_text(json.dumps(manifest))
        return version

    def _manifest(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_versions/{number:06d}.json")


def _count_parts_to_keep(append_counts: list[int]) -> int:
    """Count the leading parts the next append leaves uncompacted, given the appends per part."""
    num_retained, tier_size = len(append_counts), 1
    while append_counts[:num_retained][1 - _MERGE_FACTOR :] == [tier_size] * (
        _MERGE_FACTOR - 1
    ):
        num_retained = num_retained - (_MERGE_FACTOR - 1)
        tier_size = tier_size * _MERGE_FACTOR
    return num_retained
