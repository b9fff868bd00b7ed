"""Scratch tables in the shared checkpoint directory, and DataFrame size estimates.

Intermediate results are written to Parquet rather than cached. This survives executor loss,
truncates the lineage of iterative jobs, and gives the optimizer accurate size statistics, so a
join broadcasts a result only if it is actually small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from halfstar.files import HadoopPath

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch directories created during this run. Only these paths are ever deleted.
_scratch_paths: WeakKeyDictionary[DataFrame, HadoopPath] = WeakKeyDictionary()
# Spark stores bucketing metadata only in the catalog, so bucketed tables also need a table name.
_scratch_table_names: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_checkpoint_dir()


@cache
def _local_checkpoint_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='halfstar-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table that is deleted on application exit, and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    return _register_scratch_path(spark.read.schema(rows.schema).parquet(path), path)


def materialize_bucketed(
    rows: DataFrame, n_buckets: int, key: str, sort_col: str, partition_col: str
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so joins and aggregations on it avoid a shuffle.

    Each bucket has one file per ``partition_col`` value, sorted by ``key`` and ``sort_col``.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = (
        rows.repartition(n_buckets, key)
        .write.partitionBy(partition_col)
        .bucketBy(n_buckets, key)
    )
    writer.sortBy(key, sort_col).saveAsTable(table_name, format="parquet", path=path)
    table = _register_scratch_path(spark.table(table_name), path)
    _scratch_table_names[table] = table_name
    return table


def _register_scratch_path(table: DataFrame, path: str) -> DataFrame:
    _scratch_paths[table] = HadoopPath(table.sparkSession, path)
    _scratch_paths[table].remove_at_exit()
    return table


def discard(*tables: DataFrame) -> None:
    """Delete scratch tables once no query plan depends on them. Other DataFrames are ignored."""
    for table in tables:
        if table_name := _scratch_table_names.pop(table, None):
            table.sparkSession.sql(f"DROP TABLE IF EXISTS {table_name}")
        if path := _scratch_paths.pop(table, None):
            path.remove()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def freeing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup at query completion instead of waiting for GC."""
    return configured(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored tables."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether ``rows`` is known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def ensure_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for accurate size stats, unless already materialized or broadcastable.

    The optimizer estimates an aggregate to be about as large as its input, even when a huge table
    reduces to a few thousand groups. Writing the result out exposes its actual size.
    """
    return (
        rows if rows in _scratch_paths or is_broadcastable(rows) else materialize(rows)
    )
