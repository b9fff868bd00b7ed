"""Train/validation splits of ratings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import HOLDOUT_FRACTION, SEED
from halfstar.operators.grouping import count_copies
from halfstar.operators.lookup import Lookup, lookup_all
from halfstar.operators.ranking import order_statistics
from halfstar.parallel import map_concurrently, run_concurrently
from halfstar.scratch import materialize, ensure_size_stats

# A model can score a row only if its value for each of these keys appears in the training set.
ENTITY_KEYS = ("movie_id", "user_id")

_QUARTILES = (0, 0.25, 0.5, 0.75, 1)
_DRAW_RANGE = 1 << 63
_MAX_DRAW_ATTEMPTS = 5
# Rows with more copies than this are exploded in chunks, which are distributed across the cluster.
_COPY_CHUNK_SIZE = 256


def stratified_split(
    df: DataFrame,
    share: Fraction | float = HOLDOUT_FRACTION,
    seed: int = SEED,
    stratify_by: str = "rating",
) -> DataFrame:
    """Hold out exactly ``ceil(share * n)`` random rows from each ``stratify_by`` quartile of size n.

    Adds ``stratum`` and ``split`` (``holdout`` or ``train``), and drops rows where ``stratify_by``
    is null. Each row is hashed on the seed, its values and its index among duplicates, and the
    lowest hashes in each stratum are held out. The result is therefore independent of input order
    and partitioning, and no stratum needs a full sort.
    """
    distinct_df = materialize(count_copies(df.filter(F.isnotnull(stratify_by))))
    return stratified_split_from_counts(distinct_df, share, seed, stratify_by)


def stratified_split_from_counts(
    distinct_df: DataFrame,
    share: Fraction | float,
    seed: int,
    stratify_by: str = "rating",
) -> DataFrame:
    """Apply `stratified_split` to the rows represented by a materialized `count_copies` result."""
    share = Fraction(str(share))
    if not 0 < share < 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    columns = distinct_df.drop("_copies").columns
    cumulative_counts, exploded_df = run_concurrently(
        distinct_df.sparkSession,
        lambda: _compute_strata(distinct_df, stratify_by),
        lambda: _explode_copies(distinct_df),
    )
    stratum = sum(
        (
            (F.col(stratify_by) > upper_bound).cast("int")
            for upper_bound in cumulative_counts
        ),
        F.lit(0),
    )
    rank_ranges = enumerate(pairwise([0, *cumulative_counts.values()]))
    stratum_sizes = {
        stratum_id: end - start
        for stratum_id, (start, end) in rank_ranges
        if end > start
    }
    stratified_df = exploded_df.withColumn("stratum", stratum)

    for attempt in range(_MAX_DRAW_ATTEMPTS):
        row_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(attempt), *columns, "_copy"), 1
        )
        is_holdout = _build_holdout_condition(
            stratified_df, row_hash, stratum_sizes, share
        )
        if is_holdout is not None:
            split = F.when(is_holdout, "holdout").otherwise("train")
            return stratified_df.select(*columns, "stratum", split.alias("split"))
    raise RuntimeError("no draw met the quotas; does the input change between reads?")


def _compute_strata(distinct_df: DataFrame, stratify_by: str) -> dict[float, int]:
    """Map each stratum's upper bound, in ascending order, to its cumulative row count.

    The bounds are the distinct, linearly interpolated quartiles above the minimum value.
    """
    counts_df = materialize(
        distinct_df.groupBy(stratify_by).agg(F.sum("_copies").alias("count"))
    )
    n_rows = counts_df.agg(F.sum("count")).first()[0]
    if not n_rows:
        return {}
    positions = [1 + quantile * (n_rows - 1) for quantile in _QUARTILES]
    ranks = [
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    ]
    order_stats = order_statistics(counts_df, [stratify_by], ranks)
    boundaries = {
        low[stratify_by]
        + (high[stratify_by] - low[stratify_by]) * (position % 1): low.last_rank
        for position, low, high in zip(positions, order_stats[::2], order_stats[1::2])
    }
    return dict(list(boundaries.items())[1:]) or boundaries


def _explode_copies(distinct_df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, with a 1-based index in ``_copy``."""
    n_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    exploded_rare_df = distinct_df.filter(
        F.col("_copies") <= _COPY_CHUNK_SIZE
    ).selectExpr("*", "explode(sequence(1L, _copies)) AS _copy")
    frequent_df = distinct_df.filter(F.col("_copies") > _COPY_CHUNK_SIZE)
    if frequent_df.isEmpty():
        return exploded_rare_df
    exploded_frequent_df = (
        frequent_df.selectExpr(
            "*", f"greatest({_COPY_CHUNK_SIZE}, ceil(sqrt(_copies))) AS _run"
        )
        .selectExpr("*", "explode(sequence(1L, _copies, _run)) AS _first")
        .repartition(n_partitions, *distinct_df.columns, "_first")
        .selectExpr(
            "*", "explode(sequence(_first, least(_first + _run - 1, _copies))) AS _copy"
        )
    )
    return exploded_rare_df.unionByName(exploded_frequent_df.drop("_run", "_first"))


def _build_holdout_condition(
    df: DataFrame, row_hash: Column, stratum_sizes: dict[int, int], share: Fraction
) -> Column | None:
    """Build a predicate that selects exactly each stratum's quota of lowest hashes.

    Hashes are uniform, so the cutoff lies in an interval around ``share`` containing O(sqrt(n)) of
    a stratum's n rows (Meng, 2013). Only that interval is ranked; the other rows are just counted.
    In the very unlikely case that the cutoff falls outside the interval or between equal hashes,
    this returns None and the caller retries with a new hash.
    """
    if not stratum_sizes:
        return F.lit(False)
    strata = sorted(stratum_sizes)

    def lookup_by_stratum(values: Sequence[int]) -> Column:
        return F.expr(
            f"map({', '.join(f'{s}, {n}L' for s, n in zip(strata, values))})[stratum]"
        )

    def interval_bound(sign: int) -> Column:
        bounds = (
            int((share + sign * 4 / math.sqrt(stratum_sizes[s])) * _DRAW_RANGE)
            for s in strata
        )
        return lookup_by_stratum(
            [min(max(bound, 0), _DRAW_RANGE - 1) for bound in bounds]
        )

    clamped_hash = F.least(F.greatest(row_hash, interval_bound(-1)), interval_bound(1))
    counts_df = df.groupBy("stratum", clamped_hash.alias("draw")).count()
    cutoff_ranks = [
        sum(stratum_sizes[lower] for lower in strata if lower < s)
        + math.ceil(stratum_sizes[s] * share)
        for s in strata
    ]
    cutoffs = order_statistics(counts_df, ["stratum", "draw"], cutoff_ranks)
    if [cutoff.last_rank for cutoff in cutoffs] != cutoff_ranks:
        return None
    return clamped_hash <= lookup_by_stratum([cutoff.draw for cutoff in cutoffs])


def distinct_key_values(
    train: DataFrame, keys: Sequence[str] = ENTITY_KEYS
) -> dict[str, DataFrame]:
    """Map each key to a DataFrame of its distinct values in ``train``."""
    distinct_dfs = map_concurrently(
        train.sparkSession,
        lambda key: ensure_size_stats(train.select(key).distinct()),
        keys,
    )
    return dict(zip(keys, distinct_dfs))


def filter_warm_start_rows(
    holdout: DataFrame, train: DataFrame, keys: Sequence[str] = ENTITY_KEYS
) -> DataFrame:
    """Return the holdout rows whose value for each key, checked independently, is in ``train``."""
    train_keys = distinct_key_values(train, keys)
    return lookup_all(
        holdout, [Lookup(train_keys[key], key, "left_semi") for key in keys]
    )


def flag_unseen(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``unseen_movie`` and ``unseen_user`` flags for movies and users missing from ``train``."""
    flag_columns = {"movie_id": "unseen_movie", "user_id": "unseen_user"}
    lookups = [
        Lookup(values_df.withColumn(flag_columns[key], F.lit(False)), key)
        for key, values_df in distinct_key_values(train).items()
    ]
    return lookup_all(holdout, lookups).fillna(True, list(flag_columns.values()))


def filter_cold_start_rows(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return rows `filter_warm_start_rows` drops; ``reason`` is ``user``, ``movie`` or ``both``."""
    reason = "CASE WHEN NOT unseen_movie THEN 'user' WHEN NOT unseen_user THEN 'movie' ELSE 'both' END"
    cold_start_df = flag_unseen(holdout, train).filter("unseen_movie OR unseen_user")
    return cold_start_df.selectExpr(*holdout.columns, f"{reason} AS reason")


def assign_holdout(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Set ``split`` to ``validation``, or to ``train`` for cold-start rows, flagged as ``moved``.

    Rows are checked once against the original ``train``, so moving one does not affect the others.
    """
    return flag_unseen(holdout, train).selectExpr(
        *holdout.columns,
        "if(unseen_movie OR unseen_user, 'train', 'validation') AS split",
        "unseen_movie OR unseen_user AS moved",
    )


def warm_start_split(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Union both sets, assigning splits so every validation user and movie appears in training."""
    labeled_train_df = train.selectExpr("*", "'train' AS split", "false AS moved")
    return labeled_train_df.unionByName(assign_holdout(holdout, train))
