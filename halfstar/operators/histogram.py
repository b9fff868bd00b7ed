"""Histograms of group sizes on a logarithmic scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import HISTOGRAM_BINS
from halfstar.operators.grouping import row_count

# The bin width used when all groups have the same size, and the tolerance that keeps a size exactly
# on a bin edge in the lower bin despite floating-point error.
FALLBACK_BIN_WIDTH = 0.1
BIN_EDGE_TOLERANCE = 1e-8


def activity_histogram(
    df: DataFrame, key: str, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """For each ``bin``, count the values of ``key`` whose row count is in ``(lo, hi]``.

    On the log10 scale the bins have equal width and are centred on multiples of that width. Empty
    bins between the first and the last are included.
    """
    log_sizes = df.groupBy(key).agg(F.log10(row_count(df)).alias("x"))
    raw_width = (F.max("x") - F.min("x")) / (n_bins - 1)
    bin_width = log_sizes.agg(
        F.when(raw_width > 0, raw_width).otherwise(FALLBACK_BIN_WIDTH)
    ).scalar()
    bin_counts = (
        log_sizes.withColumn("width", bin_width)
        .groupBy(
            "width", F.expr(f"ceil(x / width - 0.5D - {BIN_EDGE_TOLERANCE}D) AS slot")
        )
        .count()
    )
    bin_range = bin_counts.groupBy("width").agg(
        F.expr("sequence(min(slot), max(slot)) AS slots"),
        F.expr("map_from_entries(collect_list(struct(slot, count))) AS counts"),
    )
    return bin_range.selectExpr("*", "posexplode(slots) AS (bin, slot)").selectExpr(
        "bin",
        "pow(10, (slot - 0.5D) * width) AS lo",
        "pow(10, (slot + 0.5D) * width) AS hi",
        "zeroifnull(counts[slot]) AS n",
    )
