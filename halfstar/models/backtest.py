"""Expanding-window backtest of the movie and user model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import MOVIE_USER_PENALTY
from halfstar.functions.calendar import utc_year
from halfstar.functions.literals import literal_array, literal_array_element
from halfstar.models.terms import MOVIE, USER, Term
from halfstar.operators.features import filter_complete_ratings
from halfstar.operators.grouping import repartition_for_aggregation
from halfstar.operators.lookup import lookup
from halfstar.scratch import materialize


def yearly_backtest(
    ratings: DataFrame, penalty: float = MOVIE_USER_PENALTY
) -> DataFrame:
    """Predict each year's ratings with a model trained on all earlier years and report the RMSE.

    All years are fitted together: every movie and user gets an array with one effect per test
    year, so the number of passes doesn't grow with the number of years. An unseen user or movie
    contributes 0, and ``n_cold`` counts these cold-start rows. ``mean_rmse`` is the RMSE of the
    mean-only baseline.
    """
    df = filter_complete_ratings(ratings).withColumn("year", utc_year())
    yearly_stats = sorted(
        df.groupBy("year").agg(F.count("*"), F.sum("rating")).collect()
    )
    test_years = [year for year, _, _ in yearly_stats[1:]]
    train_counts = list(accumulate(n for _, n, _ in yearly_stats[:-1]))
    train_sums = accumulate(total for _, _, total in yearly_stats[:-1])
    means = [total / n for total, n in zip(train_sums, train_counts)]

    partitioned = repartition_for_aggregation(
        df, MOVIE.key, max(train_counts, default=0), len(test_years)
    )
    movie_effects = materialize(
        _yearly_effects(
            partitioned, MOVIE, test_years, penalty, lambda i: f"rating - {means[i]}D"
        )
    )
    df = lookup(df, movie_effects, MOVIE.key)
    user_effects = _yearly_effects(
        df,
        USER,
        test_years,
        penalty,
        lambda i: f"rating - {means[i]}D - movie_effects[{i}]",
    )

    # The user effect is constant per user and year, so pre-aggregate the errors before the join.
    year_index = F.expr(
        f"int(nullifzero(array_position({literal_array(test_years, 'int')}, year))) - 1"
    )
    user_year_stats = (
        df.withColumn("slot", year_index)
        .withColumn("deviation", F.col("rating") - literal_array_element(means, "slot"))
        .withColumn("error", F.expr("deviation - zeroifnull(movie_effects[slot])"))
        .groupBy("user_id", "slot")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count(movie_effects[slot]) AS n_known"),
            F.expr("sum(deviation * deviation) AS d2"),
            F.expr("sum(error) AS e1"),
            F.expr("sum(error * error) AS e2"),
        )
    )
    scored = user_year_stats.join(user_effects, "user_id").withColumn(
        "u", F.get("user_effects", "slot")
    )
    metrics = scored.groupBy(
        literal_array_element(test_years, "slot", "int").alias("test_year")
    ).agg(
        F.max(literal_array_element(train_counts, "slot", "bigint")).alias("n_train"),
        F.expr("sum(n) AS n_test"),
        F.expr("sum(n - nvl2(u, n_known, 0)) AS n_cold"),
        F.expr(
            "sqrt(greatest(sum(e2 + zeroifnull(u * (n * u - 2 * e1))), 0) / sum(n)) AS rmse"
        ),
        F.expr("sqrt(sum(d2) / sum(n)) AS mean_rmse"),
    )
    # Filter out the first year last, so that fitting and scoring share one shuffle by movie.
    return metrics.filter("n_train IS NOT NULL")


def _yearly_effects(
    df: DataFrame,
    term: Term,
    test_years: Sequence[int],
    penalty: float,
    residual_sql: Callable[[int], str],
) -> DataFrame:
    """Compute each group's effect as of each test year, or null if it has no earlier rows."""
    effects_sql = ", ".join(
        f"sum({residual_sql(i)}) FILTER (WHERE year < {year}) / (count_if(year < {year}) + {penalty}D)"
        for i, year in enumerate(test_years)
    )
    effects_col = F.expr(
        f"CAST(array({effects_sql}) AS ARRAY<double>) AS {term.name}_effects"
    )
    return df.groupBy(term.key).agg(effects_col)
