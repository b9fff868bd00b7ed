"""Helpers for embedding short Python lists in a Spark plan as literals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_array(values: Iterable[float | None], dtype: str) -> str:
    """Build SQL for a numeric array, which takes one JVM call instead of several per element."""
    suffix = {"int": "", "bigint": "L", "double": "D"}[dtype]
    elements = ", ".join(
        "NULL" if value is None else f"{value!r}{suffix}" for value in values
    )
    return f"CAST(array({elements}) AS ARRAY<{dtype}>)"


def literal_array_element(
    values: Iterable[float | None], index_expr: str, dtype: str = "double"
) -> Column:
    """Return the element of ``values`` at the zero-based index given by the SQL ``index_expr``."""
    return F.expr(f"{literal_array(values, dtype)}[{index_expr}]")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Return whether a date column's value is in ``dates``."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"{column} IN ({date_literals})" if date_literals else "false")


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from literal columns."""
    return spark.range(0, 1, 1, 1).select(
        *(value.alias(name) for name, value in columns.items())
    )


def explode_to_rows(**columns: Sequence[Column]) -> Column:
    """Explode equal-length lists into one row per index, e.g. to unpivot aggregates of one scan."""
    records = zip(*columns.values(), strict=True)
    structs = (
        F.struct(*(v.alias(name) for name, v in zip(columns, record)))
        for record in records
    )
    return F.inline(F.array(*structs))
