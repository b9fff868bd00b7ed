"""Write a stream to a store with exactly-once semantics.

Spark's checkpoint records the input of each micro-batch, and the store commits the batch ID
atomically with the results. On restart, a batch is therefore either fully committed and skipped,
or uncommitted and reprocessed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.grouping import sum_by
from halfstar.scratch import discard
from halfstar.sources.store import Store, Version


@dataclass(frozen=True)
class Update:
    """A batch's changes for `Store.publish`, plus the ``scratch`` tables to discard afterwards."""

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    cluster_by: Mapping[str, str] = field(default_factory=dict)
    scratch: Sequence[DataFrame] = ()

    def __or__(self, other: Update) -> Update:
        return Update(
            {**self.replace, **other.replace},
            {**self.append, **other.append},
            {**self.notes, **other.notes},
            {**self.cluster_by, **other.cluster_by},
            [*self.scratch, *other.scratch],
        )


@dataclass(frozen=True)
class StreamJob:
    """Commits the result of ``update`` on each batch and the latest version (initially None)."""

    stream: DataFrame
    store: Store
    update: Callable[[DataFrame, Version | None], Update]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._apply)
        writer = writer.option("checkpointLocation", f"{self.store.root}/_checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> Version:
        """Process all available input, stop, and return the store's latest version."""
        self.start(availableNow=True).awaitTermination()
        if self.store.latest() is None:
            # No input yet. Publish empty tables so that readers can still query them.
            self._apply(self.store.spark.createDataFrame([], self.stream.schema), -1)
        return self.store.current()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.store.latest()
        batch.persist()
        try:
            # Force evaluation even for skipped batches so that the streaming state advances.
            batch.count()
            if previous is None or previous.notes["batch_id"] < batch_id:
                update = self.update(batch, previous)
                notes = {**update.notes, "batch_id": batch_id}
                self.store.publish(
                    update.replace, update.append, notes, cluster_by=update.cluster_by
                )
                discard(*update.scratch)
        finally:
            batch.unpersist()


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Remove duplicate events from a stream.

    No watermark is used because duplicates can arrive weeks later. Unlike ``dropDuplicates``, an
    aggregation combines duplicates before the shuffle, so a heavily repeated event doesn't cause
    skew. An event is new if its earliest and latest batch timestamps are equal.
    """
    with_batch_time = feed.withColumn("_batch_time", F.current_timestamp())
    is_new = F.expr("min(_batch_time) = max(_batch_time) AS _is_new")
    return (
        with_batch_time.groupBy(*feed.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def add_to_totals(
    increments: DataFrame, keys: list[str], previous: Version | None, table: str
) -> DataFrame:
    """Sum the non-key columns of ``increments`` by ``keys``, adding the totals in ``table``."""
    if previous is not None:
        increments = increments.unionByName(
            previous.read(table).select(*increments.columns)
        )
    return sum_by(increments, *keys)
