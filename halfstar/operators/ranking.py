"""Global ranks and running totals that avoid sorting a large table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from halfstar.functions.literals import literal_array_element
from halfstar.scratch import is_broadcastable, materialize, ensure_size_stats


def top_k_with_ties(df: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending score, including ties, with their rank in ``place``.

    Only the top ``k`` scores are gathered in a single task; tied rows are not shuffled.
    """
    top_scores = (
        df.orderBy(F.desc(score_col)).limit(k).agg(F.collect_list(score_col)).scalar()
    )
    rank = F.array_position(F.sort_array(top_scores, asc=False), F.col(score_col)).cast(
        "int"
    )
    return df.withColumn("place", rank).filter("place > 0")


def top_k_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    k: int,
    keep_ties: bool = True,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark applies the limit within each partition before the shuffle, so large groups cause no
    skew.
    """
    rank = (F.rank() if keep_ties else F.row_number()).over(
        Window.partitionBy(group_col).orderBy(*order_by)
    )
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer ``weight``, ordered by ``order_by``.

    A large table is range-partitioned, and each partition's cumulative sum is offset by the total
    of the preceding partitions.
    """
    df = ensure_size_stats(df)
    window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if is_broadcastable(df):
        return df.withColumn(output_col, F.sum(weight).over(window))

    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    partition_col = "_range"
    while partition_col in {column.lower() for column in (*df.columns, output_col)}:
        partition_col += "_"
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    totals = dict(partitioned_df.groupBy(partition_col).agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    local_sum = F.sum(weight).over(window.partitionBy(partition_col))
    return partitioned_df.withColumn(
        output_col, literal_array_element(offsets, partition_col, "bigint") + local_sum
    ).drop(partition_col)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    dtype: str = "bigint",
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``."""
    return running_total(df, order_by, F.lit(1), output_col).withColumn(
        output_col, F.col(output_col).cast(dtype)
    )


def order_statistics(
    counts_df: DataFrame, order_by: Sequence[str], ranks: Sequence[int]
) -> list[Row]:
    """Return the row at each 1-based rank, given distinct values and their ``count``.

    Each returned row also has ``last_rank``, the highest rank that its value occupies.
    """
    cumulative_df = running_total(counts_df, order_by, "count", "last_rank")
    predicate = " OR ".join(
        f"{rank} BETWEEN last_rank - count + 1 AND last_rank" for rank in ranks
    )
    matches = sorted(
        cumulative_df.filter(predicate).collect(), key=lambda row: row.last_rank
    )
    return [next(row for row in matches if row.last_rank >= rank) for rank in ranks]
