"""Point-in-time features for each rating, computed only from strictly earlier ratings.

The ratings are shuffled three times: by time, by movie and by user. Each time, a window adds
running totals directly to the rows, so no table of their size is materialized or joined back.

Most movies and users are a single window partition. To avoid skew, the global group and the hot
keys are split into time periods, and a small table supplies each period with the cumulative totals
of the prior ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from halfstar.defaults import MOVIE_PENALTY
from halfstar.functions.catalog import genre_tags
from halfstar.operators import spreading
from halfstar.operators.features import explode_genre_tags, filter_complete_ratings
from halfstar.operators.grouping import count_by
from halfstar.parallel import map_concurrently
from halfstar.scratch import discard, materialize

# The first length is the square root of the timestamp range. An oversized period is split into
# periods of the next length.
_PERIOD_SECONDS = (1 << 16, 1 << 8, 1)


@dataclass(frozen=True)
class _TimeBuckets:
    """Assigns each row a time ``period``, identified by its start timestamp.

    ``crowded`` lists the seconds with too many rows for one task. Rows with the same timestamp are
    not in each other's history, so those can safely be salted across ``n_pieces`` partitions.
    """

    period: Column
    crowded: list[int]
    n_pieces: int

    @classmethod
    def of(cls, df: DataFrame) -> _TimeBuckets:
        period, oversized = None, {}
        for seconds in _PERIOD_SECONDS:
            period_start = F.expr(f"ts - pmod(ts, {seconds})")
            period = (
                F.when(period.isin(*oversized), period_start).otherwise(period)
                if oversized
                else period_start
            )
            oversized = dict(
                count_by(df, period).filter(F.col("n") > spreading.TASK_ROWS).collect()
            )
            if not oversized:
                break
        n_salts = math.ceil(max(oversized.values(), default=1) / spreading.TASK_ROWS)
        return cls(period, list(oversized), n_salts)


@dataclass(frozen=True)
class _SkewPartitioner:
    """Partitions rows by ``keys``, further splitting only the ``hot`` keys by time period."""

    keys: tuple[str, ...]
    hot: Column | None
    calendar: _TimeBuckets

    @property
    def columns(self) -> list[str]:
        """The window partition columns. Including a constant one would cause an extra shuffle."""
        if self.hot is None:
            return list(self.keys)
        return [*self.keys, "_period", *(["_piece"] if self.calendar.crowded else [])]

    def cut_rows(self, df: DataFrame) -> DataFrame:
        """Filter to the rows with hot keys and add their ``_period``."""
        return df.filter(self._is_cut).withColumn("_period", self.calendar.period)

    def per_piece(self, periods: DataFrame) -> DataFrame:
        """Replicate each row of a hot key's ``_period`` for every salt value, ``_piece``."""
        return periods.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), self._n_pieces - 1))
        )

    def deal(self, df: DataFrame, n_tasks: int) -> DataFrame:
        """Add ``_period`` and the salt ``_piece``, then repartition by the partition columns."""
        bucketed_df = df.withColumn(
            "_period", F.when(self._is_cut, self.calendar.period).otherwise(0)
        )
        salt_hash = (
            F.hash("user_id", "movie_id").cast("bigint") + F.spark_partition_id()
        )
        salt = F.when(
            self._is_cut, F.pmod(salt_hash, self._n_pieces).cast("int")
        ).otherwise(0)
        return bucketed_df.withColumn("_piece", salt).repartition(
            n_tasks, *self.columns
        )

    def in_time(self, *extra_keys: str) -> WindowSpec:
        """Return a window over the partition columns and ``extra_keys``, ordered by timestamp."""
        return Window.partitionBy(*self.columns, *extra_keys).orderBy("ts")

    def totals_within(self, *extra_keys: str) -> Column:
        """Return ``n``, ``total`` and ``last_ts`` over strictly earlier rows in the partition."""
        prior_window = self.in_time(*extra_keys).rangeBetween(
            Window.unboundedPreceding, -1
        )
        return F.struct(
            *(
                agg.over(prior_window).alias(name)
                for name, agg in _history_aggregates().items()
            )
        )

    def join(self, partitioned_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join ``lookup_df`` on the partition columns without reshuffling ``partitioned_df``."""
        value_cols = [
            name
            for name in lookup_df.columns
            if name not in (*self.keys, "_period", "_piece")
        ]
        build_side = lookup_df.select(*self.columns, *value_cols).hint("shuffle_hash")
        return partitioned_df.join(build_side, self.columns, "left")

    @property
    def _is_cut(self) -> Column:
        return F.lit(False) if self.hot is None else self.hot

    @property
    def _n_pieces(self) -> Column:
        is_oversized = F.col("_period").isin(self.calendar.crowded)
        return F.when(is_oversized, self.calendar.n_pieces).otherwise(1)


@dataclass(frozen=True)
class HistoryTables:
    """Global, movie and user partitioners (``stretches``) and prior-period totals (``carried``)."""

    stretches: list[_SkewPartitioner]
    carried: list[DataFrame]
    n_tasks: int

    def discard(self) -> None:
        """Release the scratch tables. DataFrames that still read them become invalid."""
        discard(*self.carried)


def _history_aggregates() -> dict[str, Column]:
    return {"n": F.count("*"), "total": F.sum("rating"), "last_ts": F.max("ts")}


def compute_prior_period_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return, per group and ``_period``, the cumulative totals of prior periods as ``_carried``."""
    period_totals = ratings.groupBy(*keys, "_period").agg(
        *(v.alias(k) for k, v in _history_aggregates().items())
    )
    window = Window.partitionBy(*keys).orderBy("_period")
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    agg_exprs = {"n": F.sum("n"), "total": F.sum("total"), "last_ts": F.max("last_ts")}
    prior_totals = F.struct(
        *(agg.over(prior_window).alias(name) for name, agg in agg_exprs.items())
    )
    return period_totals.select(*keys, "_period", prior_totals.alias("_carried"))


def build_history_tables(ratings: DataFrame, movies: DataFrame) -> HistoryTables:
    """Build the tables that `with_history_features` needs for the same ratings.

    They can be discarded once the features have been materialized.
    """
    df = filter_complete_ratings(ratings)
    spark = ratings.sparkSession
    time_buckets = _TimeBuckets.of(df)
    overall = _SkewPartitioner((), F.lit(True), time_buckets)
    by_movie, by_user = (
        _SkewPartitioner((key,), spreading.is_hot(df, key), time_buckets)
        for key in ("movie_id", "user_id")
    )

    catalog = movies.selectExpr("movie_id", "genres AS _genres").dropDuplicates(
        ["movie_id"]
    )
    movie_totals = by_movie.per_piece(
        compute_prior_period_totals(by_movie.cut_rows(df), "movie_id")
    )
    hot_user_df = by_user.cut_rows(df)
    join_keys = ["user_id", "_period"]
    tag_totals = compute_prior_period_totals(
        explode_genre_tags(hot_user_df, movies), "user_id", "genre"
    ).groupBy(join_keys)
    tag_map = F.expr(
        "map_from_entries(collect_list(struct(genre, _carried))) AS _carried_by_tag"
    )
    user_totals = compute_prior_period_totals(hot_user_df, "user_id").join(
        tag_totals.agg(tag_map), join_keys, "left"
    )
    tables = [
        overall.per_piece(compute_prior_period_totals(overall.cut_rows(df))),
        movie_totals.join(catalog, "movie_id", "full").fillna(0, ["_period", "_piece"]),
        by_user.per_piece(user_totals),
    ]
    materialized = map_concurrently(spark, materialize, tables)
    n_tasks = spreading.task_count(spark, df.count())
    return HistoryTables([overall, by_movie, by_user], materialized, n_tasks)


def with_history_features(
    ratings: DataFrame, tables: HistoryTables, penalty: float = MOVIE_PENALTY
) -> DataFrame:
    """Add features computed from strictly earlier rows, dropping rows with no rating or timestamp.

    The features are the global ``past_mean``; ``movie_n`` and ``movie_score``, shrunk towards that
    mean; ``user_n``, ``user_mean`` and ``user_gap``, the seconds since the user's last rating; and
    ``user_genre_mean``, the user's mean rating per tag, averaged over the movie's tags.
    """
    overall, by_movie, by_user = tables.stretches
    global_totals, movie_totals, user_totals = tables.carried

    def build_total_exprs(window_col: str, prior_col: str) -> list[str]:
        return [
            f"(zeroifnull({window_col}.{field}) + zeroifnull({prior_col}.{field}))"
            for field in ("n", "total")
        ]

    def build_feature_exprs(key: str, **exprs: str) -> list[str]:
        return [
            f"if({key} IS NULL, NULL, {expr}) AS {name}" for name, expr in exprs.items()
        ]

    def with_running_totals(df: DataFrame, partitioner: _SkewPartitioner) -> DataFrame:
        return partitioner.deal(df, tables.n_tasks).withColumn(
            "_within", partitioner.totals_within()
        )

    n, total = build_total_exprs("_within", "_carried")
    df = filter_complete_ratings(ratings)
    df = overall.join(with_running_totals(df, overall), global_totals).selectExpr(
        *df.columns, f"try_divide({total}, {n}) AS past_mean"
    )
    score_expr = f"({total} + {penalty}D * past_mean) / ({n} + {penalty}D)"
    df = by_movie.join(with_running_totals(df, by_movie), movie_totals).selectExpr(
        *df.columns,
        *build_feature_exprs("movie_id", movie_n=n, movie_score=score_expr),
        "_genres",
    )

    # Explode each row by tag, then aggregate it back within the same task to avoid a shuffle.
    exploded_df = (
        with_running_totals(df, by_user)
        .withColumn("_row", F.row_number().over(by_user.in_time()))
        .withColumn("_tag", F.explode_outer(genre_tags("_genres")))
        .withColumn("_within_tag", by_user.totals_within("_tag"))
    )
    tag_n, tag_total = build_total_exprs("_within_tag", "_carried_by_tag[_tag]")
    user_features = build_feature_exprs(
        "user_id",
        user_n=n,
        user_mean=f"try_divide({total}, {n})",
        user_gap="ts - coalesce(_within.last_ts, _carried.last_ts)",
        _tag_mean=f"if(_tag IS NULL, NULL, try_divide({tag_total}, {tag_n}))",
    )
    row_key = [*by_user.columns, "_row"]
    helper_cols = row_key[1:]
    per_tag_df = by_user.join(exploded_df, user_totals).selectExpr(
        *df.columns, *user_features, *helper_cols
    )
    output_cols = per_tag_df.drop("_genres", "_tag_mean", *helper_cols).columns
    first_values = (
        F.first(name).alias(name) for name in output_cols if name != "user_id"
    )
    aggregated_df = per_tag_df.groupBy(row_key).agg(
        *first_values, F.avg("_tag_mean").alias("user_genre_mean")
    )
    return aggregated_df.select(*output_cols, "user_genre_mean")
