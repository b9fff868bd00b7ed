"""Counts and sums by key. Map-side partial aggregation keeps hot keys from causing skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import total

# When both thresholds are met, rows are repartitioned by user or movie before a wide aggregation.
_GATHER_FROM_ROWS = 20_000_000
_MIN_SUMS_TO_REPARTITION = 4


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate the rows, recording each one's number of occurrences in ``_copies``.

    The count and rating aggregates below use ``_copies`` as a weight, so they give the same results
    as on the original rows. With few columns the output is small, so many reports can share one
    scan of the ratings.
    """
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))


def row_count(rows: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate counting all rows or those that match, weighted by any ``_copies``."""
    if "_copies" not in rows.columns:
        return F.count("*") if condition is None else F.count_if(condition)
    return total(
        "_copies" if condition is None else F.when(condition, F.col("_copies"))
    )


def rating_sum(rows: DataFrame) -> Column:
    """Return an aggregate summing the ratings, weighted by ``_copies`` if present."""
    return F.sum(F.expr("rating * _copies") if "_copies" in rows.columns else "rating")


def count_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count ``n`` per group of ``keys``. Null keys form their own group."""
    return rows.groupBy(*keys).agg(row_count(rows).alias("n"))


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count ``n`` and rating sum ``total`` per group of ``keys``."""
    agg_exprs = row_count(ratings).alias("n"), rating_sum(ratings).alias("total")
    return ratings.groupBy(*keys).agg(*agg_exprs)


def sum_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum every other column, keeping the column names."""
    sums = (F.sum(name).alias(name) for name in rows.columns if name not in keys)
    return rows.groupBy(*keys).agg(*sums)


def repartition_for_aggregation(
    rows: DataFrame, key: str, n_rows: int, n_sums: int
) -> DataFrame:
    """Rebalance ``n_rows`` rows, if worthwhile, before computing ``n_sums`` sums by user or movie.

    In a very large table a task sees most users only once, so partial aggregation would only widen
    the rows before the shuffle. Rebalancing colocates the narrow rows first. It uses a hash of the
    key, so that Spark can still split a hot key's partition.
    """
    if n_rows < _GATHER_FROM_ROWS or n_sums < _MIN_SUMS_TO_REPARTITION:
        return rows
    return rows.withColumn("_gather", F.xxhash64(key)).hint("rebalance", "_gather")
