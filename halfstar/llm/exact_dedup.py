"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id (the
``name`` column). Adjacent ids are then paired and the pairs get ids in the same way, until each
text has a single id. Ids come from comparing values, so different texts cannot collide, and no
shuffled row is larger than a block regardless of text length. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.defaults import SEED
from halfstar.llm.rows import (
    select_group_representatives,
    filter_to_representatives,
    row_key,
    with_row_ids,
)
from halfstar.scratch import discard, materialize

BLOCK_BYTES = 1024
# Values are sorted within buckets, and an id combines the bucket with the value's rank in it.
_NUM_BUCKETS = 1 << 20
_MAX_LEVELS = 32
# Hot values are detected by sampling. This only affects partitioning, never which texts are equal.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 8


def normalized_text() -> Column:
    """Collapse each whitespace run in ``text`` to one space. The regex skips single spaces."""
    return F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def mark_copies(
    docs: DataFrame,
    carry: Mapping[str, Column] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``identity``, ``keep_id``, ``group_size`` and ``kept``.

    Documents share an ``identity`` if and only if their `normalized_text` is equal; null and empty
    texts are equal. One row per group is ``kept``, even if its smallest id is duplicated or all its
    ids are null. ``key`` is the `row_key`, and ``carry`` maps extra output columns to expressions.
    """
    carry = carry or {}
    levels = _build_id_levels(docs, block_bytes, carry)
    final_ids = (
        level_ids.filter("last = 0").selectExpr(
            "key", f"name * {_MAX_LEVELS} + {level} AS identity"
        )
        for level, level_ids in enumerate(levels)
    )
    identities = reduce(DataFrame.union, final_ids).distinct()
    keyed_docs = (
        levels[0].filter("place = 0").selectExpr("key.id AS doc_id", "key", *carry)
    )
    rows = with_row_ids(keyed_docs.join(identities, "key"))
    discard(*levels)
    return select_group_representatives(rows, "identity")


def drop_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Drop the exact duplicates identified by `mark_copies`, preserving all columns."""
    return filter_to_representatives(docs, mark_copies(docs, block_bytes=block_bytes))


def _build_id_levels(
    docs: DataFrame, block_bytes: int, carry: Mapping[str, Column]
) -> list[DataFrame]:
    """Build a DataFrame per level: the id (``name``) per ``key`` and ``place``, up to ``last``."""
    parts = _blocks(docs, block_bytes, **carry)
    hot_ids = _assign_hot_value_ids(
        _blocks(docs.sample(_SAMPLE_FRACTION, SEED), block_bytes)
    )
    levels = []
    while True:
        levels.append(materialize(_assign_value_ids(parts, hot_ids)))
        unfinished = levels[-1].filter("last > 0")
        if unfinished.isEmpty():
            return levels
        parts = _pair_adjacent_ids(unfinished)
        # A pair is no more frequent than its halves, so stop sampling once a level has no skew.
        if hot_ids is not None:
            hot_ids = _assign_hot_value_ids(parts.sample(_SAMPLE_FRACTION, SEED))


def _blocks(docs: DataFrame, size: int, /, **carry: Column) -> DataFrame:
    """Split texts into blocks. A text's first block holds the ``carry`` columns to save a scan."""
    extra_columns = (value.alias(name) for name, value in carry.items())
    normalized = normalized_text().cast("binary").alias("data")
    data = docs.select(row_key().alias("key"), normalized, *extra_columns)
    with_last_index = data.withColumn(
        "last", F.expr(f"int(greatest(length(data) - 1, 0) div {size})")
    )
    exploded = with_last_index.withColumn("place", F.expr("explode(sequence(0, last))"))
    block = f"substring(data, place * {size} + 1, {size}) AS value"
    first_block_columns = (f"if(place = 0, {name}, NULL) AS {name}" for name in carry)
    return exploded.selectExpr("key", "last", "place", block, *first_block_columns)


def _pair_adjacent_ids(level_ids: DataFrame) -> DataFrame:
    """Combine adjacent ids into one ``value``. An unpaired id is padded with 0, an unused id."""
    halved = (F.shiftright(column, 1).alias(column) for column in ("last", "place"))
    left, right = (f"max(if(place % 2 = {side}, name, NULL))" for side in (0, 1))
    pair = F.expr(f"struct({left} AS left, zeroifnull({right}) AS right) AS value")
    return level_ids.groupBy("key", *halved).agg(pair)


def _assign_value_ids(parts: DataFrame, hot_ids: DataFrame | None) -> DataFrame:
    """Replace each ``value`` with its id. Hot values already have ids, so their rows are salted."""
    if hot_ids is None:
        parts = parts.withColumn("hot_name", F.lit(None).cast("bigint"))
    else:
        parts = parts.join(F.broadcast(hot_ids), "value", "left")
    salt = F.xxhash64("key", "place", F.spark_partition_id())
    bucket_hash = F.when(F.isnull("hot_name"), F.xxhash64("value")).otherwise(salt)
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("bucket").orderBy("value"))
        .cast("bigint")
    )
    value_id = F.coalesce("hot_name", rank * _NUM_BUCKETS + F.col("bucket"))
    bucketed = parts.withColumn("bucket", F.pmod(bucket_hash, _NUM_BUCKETS))
    return bucketed.withColumn("name", value_id).drop("value", "hot_name", "bucket")


def _assign_hot_value_ids(sample: DataFrame) -> DataFrame | None:
    """Assign negative ids to values that would each fill a quarter of a shuffle partition.

    There are at most four such values per partition, which makes the table safe to broadcast.
    """
    max_hot_values = 4 * int(
        sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = sample.groupBy("value").count()
    min_count = F.greatest(
        counts.agg(F.sum("count")).scalar() / max_hot_values, F.lit(_MIN_SAMPLE_HITS)
    )
    hot_values = counts.filter(F.col("count") >= min_count).sortWithinPartitions(
        "value"
    )
    hot_ids = materialize(
        hot_values.selectExpr("value", "-1 - monotonically_increasing_id() hot_name")
    )
    return None if hot_ids.isEmpty() else hot_ids
