"""Task-level shuffle and output metrics, read from Spark's event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Metrics aggregated from task-end events."""

    tasks: list[dict] = field(default_factory=list)

    @property
    def shuffled_rows(self) -> int:
        return sum(_get_shuffle_write_metric(task, "Records") for task in self.tasks)

    @property
    def shuffled_bytes(self) -> int:
        return sum(_get_shuffle_write_metric(task, "Bytes") for task in self.tasks)

    @property
    def most_rows_of_a_task(self) -> int:
        shuffle_reads = (
            task["Task Metrics"]["Shuffle Read Metrics"] for task in self.tasks
        )
        return max(read["Total Records Read"] for read in shuffle_reads)

    @property
    def output_rows(self) -> int:
        """Total number of output rows across all operators in all query plans."""
        return self._total("number of output rows")

    @property
    def uncompressed_bytes(self) -> int:
        """Total in-memory size of the shuffled rows."""
        return self._total("data size")

    def _total(self, name: str) -> int:
        metrics = (
            metric
            for task in self.tasks
            for metric in task["Task Info"]["Accumulables"]
        )
        return sum(int(m["Update"]) for m in metrics if m.get("Name") == name)

    def shuffles_of(self, min_rows: float) -> int:
        """Count the stages that write at least ``min_rows`` shuffle records."""
        rows_by_stage = Counter()
        for task in self.tasks:
            rows_by_stage[task["Stage ID"]] += _get_shuffle_write_metric(
                task, "Records"
            )
        return sum(n >= min_rows for n in rows_by_stage.values())


def _get_shuffle_write_metric(task: dict, unit: str) -> int:
    return task["Task Metrics"]["Shuffle Write Metrics"][f"Shuffle {unit} Written"]


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[TaskMetrics]:
    """Record task metrics for the jobs run inside the ``with`` block.

    The yielded metrics are populated when the block exits. ``folder`` must be empty.
    """
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    spark_conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "costs",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        spark_conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    metrics = TaskMetrics()
    context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "costs").open(encoding="utf-8") as log_file:
        metrics.tasks = [
            event for event in map(json.loads, log_file) if "Task Metrics" in event
        ]
