"""Helpers for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_tables`, but prepend a column ``label_col`` naming each row's source table."""
    return union_tables(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
