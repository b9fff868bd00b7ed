"""Helpers for identifying rows, selecting group representatives and filtering documents by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.scratch import materialize

# About 50 MB as a hash table.
MAX_BROADCAST_KEYS = 500_000
_LARGE_GROUPS_PER_PARTITION = 4


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and a text hash, since ids may be null or duplicated."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("tag"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_row_ids(df: DataFrame, name: str = "row") -> DataFrame:
    """Add a unique row id column, materializing the result so that the ids are stable."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def select_group_representatives(df: DataFrame, group_col: str) -> DataFrame:
    """Add ``keep_id`` (the group's smallest id), ``group_size`` and ``kept`` (one row per group).

    ``df`` must have ``doc_id``, its `row_key` as ``key``, and ``row`` from `with_row_ids`. To avoid
    skew, groups that would fill over a quarter of a shuffle partition use a broadcast join. There
    are at most four such groups per shuffle partition.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "key", "row")
    groups = df.groupBy(group_col).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    representatives = materialize(
        groups.selectExpr(
            group_col, "first.doc_id AS keep_id", "group_size", "first.row AS winner"
        )
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_large = F.col("group_size") > df.count() / (
        n_partitions * _LARGE_GROUPS_PER_PARTITION
    )
    large_groups = F.broadcast(representatives.filter(is_large))
    small_group_rows = df.join(large_groups, group_col, "left_anti").join(
        representatives, group_col
    )
    joined = df.join(large_groups, group_col).union(small_group_rows)
    is_kept = F.expr("row = winner AS kept")
    return joined.select(*df.columns, "keep_id", "group_size", is_kept).drop("row")


def is_broadcastable(keys: DataFrame) -> bool:
    """Whether a table of keys has at most `MAX_BROADCAST_KEYS` rows."""
    return keys.count() <= MAX_BROADCAST_KEYS


def filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) documents whose `row_key` is in ``keys_df.key``.

    The keys are broadcast if `is_broadcastable` allows it, which avoids shuffling the texts.
    """
    key_col = unique_column_name(docs, "key")
    keys = keys_df.select(F.col("key").alias(key_col))
    if is_broadcastable(keys):
        keys = F.broadcast(keys)
    return docs.join(keys, row_key() == F.col(key_col), how)


def filter_to_representatives(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Return the documents marked as ``kept`` by `select_group_representatives`.

    Among rows with the same id and text, an arbitrary one is returned. Dropped rows are removed
    with an anti join, and only representatives that share their key with one are deduplicated.
    """
    by_key = marked.groupBy("key").agg(
        F.expr("any(kept) AS won"), F.expr("any(NOT kept) AS lost")
    )
    dropped_keys = materialize(by_key.filter("lost"))
    unique_docs = filter_by_keys(docs, dropped_keys, "left_anti")
    duplicate_keys = dropped_keys.filter("won")
    if duplicate_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    duplicate_docs = filter_by_keys(docs, duplicate_keys, "left_semi").withColumn(
        key_col, row_key()
    )
    return unique_docs.union(duplicate_docs.dropDuplicates([key_col]).drop(key_col))
