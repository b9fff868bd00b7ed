"""Skew-tolerant many-to-one joins.

The result always matches a plain join. The join strategy depends on the size estimates:

- Small lookup table: join it directly and let Spark broadcast it.
- Small input, large lookup table: prefilter the table with a semi join on the input's keys, so it
  is scanned but not shuffled.
- Large input: broadcast the table if its estimated hash table size fits `broadcast_memory_budget`.
- Both sides large: a plain shuffle would send all rows of a hot key to one task, so hot keys are
  salted and the matching lookup row is replicated for each salt. If each partition of the table
  fits in memory, a shuffle hash join avoids sorting, and therefore spilling, the input.

If the result is only summed, larger tables can be joined without a shuffle: see `lookup_in_slices`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from halfstar.defaults import SEED
from halfstar.scratch import broadcast_threshold, estimated_bytes, is_broadcastable

# Hot keys are detected from a sample. This affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
# Each salt bucket of a hot key is about a quarter of an average shuffle partition.
_SALTS_PER_PARTITION = 4

# Spark's broadcast threshold applies to compressed files, which can expand this much in memory.
_MEMORY_PER_FILE_BYTE = 16
_BROADCAST_HEAP_FRACTION = 0.1
# Per-row hash table overhead, excluding the column values.
_ROW_OVERHEAD_BYTES = 40
# Maximum stored table size per shuffle partition for choosing a hash join over a sort-merge join.
_MAX_HASH_BYTES_PER_PARTITION = 8 << 20
# Each table slice costs one scan of the input. Above this limit, fall back to a shuffle join.
_MAX_SLICES = 8

# Iterative jobs join the same DataFrame repeatedly, so cache its hot keys to sample it only once.
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


@dataclass(frozen=True)
class Lookup:
    """A join specification for a lookup table with at most one row per join key ``on``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys
    match each other.
    """

    table: DataFrame
    on: str | Sequence[str]
    how: str = "left"
    null_safe: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.on,) if isinstance(self.on, str) else tuple(self.on)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join one lookup table to ``df``. The columns of ``df`` come first, in their original order."""
    return lookup_all(df, [Lookup(lookup_df, on, how, null_safe)])


def lookup_all(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Apply several lookups in order. Consecutive joins on the same key share one shuffle of ``df``.

    Broadcast left joins are deferred as long as possible to keep their columns out of shuffles.
    """
    joined_df, output_columns = df, list(df.columns)
    salts: dict[tuple[str, ...], tuple[str, DataFrame]] = {}
    budget = broadcast_memory_budget(df.sparkSession)
    deferred: list[Lookup] = []

    def apply_deferred_joins(joined_df: DataFrame) -> DataFrame:
        while deferred:
            spec = deferred.pop(0)
            joined_df = _join(
                joined_df, spec.table, spec.keys, spec.how, spec.null_safe
            )
        return joined_df

    for spec in lookups:
        keys, lookup_df = spec.keys, spec.table
        # Read the join keys from the original input when possible to avoid recomputing earlier joins.
        key_source_df = df
        if not set(keys) <= set(df.columns):
            key_source_df = joined_df = apply_deferred_joins(joined_df)
        if spec.how in ("left", "inner"):
            output_columns += [name for name in lookup_df.columns if name not in keys]
        is_large_table = not is_broadcastable(lookup_df)
        if is_large_table and is_broadcastable(df):
            lookup_df = _join(
                lookup_df,
                key_source_df.select(*keys),
                keys,
                "left_semi",
                spec.null_safe,
            )
        elif (
            is_large_table
            and _is_much_larger(df, lookup_df)
            and (size := estimate_broadcast_bytes(lookup_df)) <= budget
        ):
            lookup_df, budget, is_large_table = (
                F.broadcast(lookup_df),
                budget - size,
                False,
            )
        elif is_large_table:
            if keys not in salts:
                salts[keys] = (
                    f"_salt_{len(salts)}",
                    find_hot_keys(key_source_df, keys),
                )
                joined_df = _add_salt(joined_df, keys, *salts[keys])
            lookup_df = _replicate_for_salts(lookup_df, keys, *salts[keys])
            keys = (*keys, salts[keys][0])
            if _is_much_larger(df, spec.table) and _fits_hash_join(spec.table):
                lookup_df = lookup_df.hint("shuffle_hash")
        if is_large_table or spec.how != "left":
            joined_df = _join(joined_df, lookup_df, keys, spec.how, spec.null_safe)
        else:
            deferred.append(Lookup(lookup_df, keys, spec.how, spec.null_safe))
    return apply_deferred_joins(joined_df).select(output_columns)


def lookup_in_slices(df: DataFrame, lookup_df: DataFrame, key: str) -> list[DataFrame]:
    """Return a left `lookup` as one or more DataFrames, to be aggregated sequentially.

    A table up to a few times the `broadcast_memory_budget` is hash-partitioned by key into slices
    that fit the budget, with one result per slice. ``df`` is scanned once per slice but not shuffled.
    """
    budget = broadcast_memory_budget(df.sparkSession)
    is_large_join = not is_broadcastable(lookup_df) and _is_much_larger(df, lookup_df)
    if (
        not is_large_join
        or (size := estimate_broadcast_bytes(lookup_df, _MAX_SLICES))
        > _MAX_SLICES * budget
    ):
        return [lookup(df, lookup_df, key)]
    slices = [(df, lookup_df)]
    if size > budget:
        n_slices = math.ceil(size / budget)
        # Cast to a common type, since equal keys of different types hash differently.
        slice_id = F.pmod(
            F.xxhash64(F.col(key).try_cast(df.schema[key].dataType)), n_slices
        )
        n_tasks = _tasks_per_slice(df, n_slices)
        slices = [
            (
                df.filter(slice_id == i).coalesce(n_tasks),
                lookup_df.filter(slice_id == i),
            )
            for i in range(n_slices)
        ]
    output_columns = [*df.columns, *lookup_df.drop(key).columns]
    return [
        left.join(F.broadcast(right), key, "left").select(output_columns)
        for left, right in slices
    ]


def _tasks_per_slice(df: DataFrame, n_slices: int) -> int:
    """Choose a task count that matches a full scan's rows per task, keeping partial sums effective."""
    spark = df.sparkSession
    task_bytes = (
        n_slices * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    # The planner's size estimate for a join can be arbitrarily large, so cap the task count.
    n_tasks = min(estimated_bytes(df) // task_bytes + 1, 2**31 - 1)
    return max(spark.sparkContext.defaultParallelism, n_tasks)


def broadcast_memory_budget(spark: SparkSession) -> float:
    """Return the bytes that one join's explicit broadcasts may use on the driver and each executor."""
    sc = spark.sparkContext
    heap_bytes = sc._jvm.Runtime.getRuntime().maxMemory()
    if not sc._jsc.sc().isLocal():
        heap_bytes = min(heap_bytes, sc._jsc.sc().executorMemory() << 20)
    return min(
        _MEMORY_PER_FILE_BYTE * broadcast_threshold(spark),
        _BROADCAST_HEAP_FRACTION * heap_bytes,
    )


def estimate_broadcast_bytes(df: DataFrame, n_slices: int = 1) -> float:
    """Estimate the hash table size of ``df``; infinite if unknown or too large for ``n_slices``."""
    column_sizes = [_value_bytes(field) for field in df.schema]
    too_large = estimated_bytes(df) > n_slices * broadcast_memory_budget(
        df.sparkSession
    )
    if too_large or any(size is None for size in column_sizes):
        return math.inf
    return (
        df.agg(
            F.sum(sum(map(F.zeroifnull, column_sizes), F.lit(_ROW_OVERHEAD_BYTES)))
        ).first()[0]
        or 0
    )


def _value_bytes(field: StructField) -> Column | None:
    value = F.col(field.name)
    match field.dataType:
        case NumericType():
            return F.lit(8)
        case StringType():
            return 12 + F.octet_length(value)
        case ArrayType(elementType=NumericType()):
            return 24 + 8 * F.array_size(value)
        case ArrayType(elementType=StringType()):
            return (
                24 + 12 * F.array_size(value) + F.octet_length(F.array_join(value, ""))
            )
    return None


def _is_much_larger(df: DataFrame, lookup_df: DataFrame) -> bool:
    return estimated_bytes(df) >= 2 * estimated_bytes(lookup_df)


def _fits_hash_join(df: DataFrame) -> bool:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return estimated_bytes(df) <= n_partitions * _MAX_HASH_BYTES_PER_PARTITION


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on both sides unless one is broadcastable."""
    if is_broadcastable(left) or is_broadcastable(right):
        return left.join(right, list(keys))
    salts = {
        "_left_salt": find_hot_keys(left, keys),
        "_right_salt": find_hot_keys(right, keys),
    }
    left_salt, right_salt = salts.items()
    left = _replicate_for_salts(_add_salt(left, keys, *left_salt), keys, *right_salt)
    right = _replicate_for_salts(_add_salt(right, keys, *right_salt), keys, *left_salt)
    return left.join(right, [*keys, *salts]).drop(*salts)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that would skew a shuffle, with each key's salt count in ``_pieces``.

    Key fractions sum to one, so there are fewer than four hot keys per shuffle partition regardless
    of data size. This bound makes the result safe to collect and broadcast.
    """
    cache = _hot_keys_cache.setdefault(df, {})
    if tuple(keys) in cache:
        return cache[tuple(keys)]
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = df.select(*keys).sample(_SAMPLE_FRACTION, SEED).groupBy(*keys).count()
    key_fraction = F.col("count") / counts_df.agg(F.sum("count")).scalar()
    n_salts = F.ceil(key_fraction * (n_partitions * _SALTS_PER_PARTITION)).cast("int")
    hot_keys_df = counts_df.select(*keys, n_salts.alias("_pieces")).filter(
        "_pieces > 1"
    )
    # Collect the hot keys so that both sides of the join and any retried task see the same values.
    collected_df = df.sparkSession.createDataFrame(
        hot_keys_df.toArrow(), hot_keys_df.schema
    )
    return cache.setdefault(tuple(keys), collected_df)


def _add_salt(
    df: DataFrame, keys: Sequence[str], salt_col: str, hot_keys_df: DataFrame
) -> DataFrame:
    # Hashing the integer columns spreads input sorted by key; the partition ID separates duplicate
    # rows. Unlike row order or floating-point sums, both are deterministic across task retries.
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    row_hash = (
        F.hash(F.lit(SEED), *integer_columns).cast("bigint") + F.spark_partition_id()
    )
    salt = F.pmod(row_hash, F.coalesce("_pieces", F.lit(1))).cast("int")
    joined_df = _join(df, F.broadcast(hot_keys_df), keys, "left", null_safe=True)
    return joined_df.withColumn(salt_col, salt).drop("_pieces")


def _replicate_for_salts(
    df: DataFrame, keys: Sequence[str], salt_col: str, hot_keys_df: DataFrame
) -> DataFrame:
    joined_df = _join(df, F.broadcast(hot_keys_df), keys, "left", null_safe=True)
    exploded_salts = F.expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
    return joined_df.withColumn(salt_col, exploded_salts).drop("_pieces")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
