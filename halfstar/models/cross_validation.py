"""K-fold cross-validation of an additive model, fitting all folds and penalties in the same passes.

Each term's table has one row per group. For each fold it stores the group's statistics over the
other folds: the row count and, per penalty, the sum of residuals. Ratings are exploded by fold only
within a task, between the joins and the partial aggregation, so adding folds doesn't add scans or
shuffle more ratings.

The last term's table would be the widest, so it is not materialized. Its groups are fitted and
scored in the same task: subtracting an effect b from n errors e gives a sum of squared errors of
sum(e * e) - 2 * b * sum(e) + n * b * b.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import COARSE_GRID
from halfstar.functions.literals import literal_array, literal_array_element
from halfstar.models.terms import MOVIE_USER, Term, join_terms
from halfstar.models.tuning import best_point
from halfstar.operators.features import rated
from halfstar.operators.grouping import rating_totals
from halfstar.operators.spreading import aggregate_by
from halfstar.scratch import discard, materialize


def cross_validate(
    ratings: DataFrame,
    terms: Sequence[Term] = MOVIE_USER,
    grid: Sequence[float] = COARSE_GRID,
    folds: int = 5,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Return the pooled out-of-fold ``rmse`` per penalty, with the lowest flagged as ``best``.

    Folds are assigned by timestamp, so duplicate rows can't leak between training and validation.
    A row is scored only if its user and movie appear in the other folds; each of these two checks
    applies only if the corresponding term is in ``terms``.
    """
    df = rated(ratings).withColumn(
        "own_fold", F.expr(f"int(zeroifnull(pmod(ts, {folds})))")
    )
    fold_stats = rating_totals(df, "own_fold").collect()
    train_stats = [
        [row for row in fold_stats if row.own_fold != fold] for fold in range(folds)
    ]
    means = [
        sum(s.total for s in stats) / max(sum(s.n for s in stats), 1)
        for stats in train_stats
    ]
    tables: list[tuple[Term, DataFrame]] = []

    def with_fold_columns(fold: Column, joined: DataFrame) -> DataFrame:
        """Add ``fold``, the ``deviation`` from its training mean, and its training group counts."""
        mean = literal_array_element(means, "fold")
        columns = {"deviation": F.col("rating") - mean}
        for term_index, (term, _) in enumerate(tables):
            n = columns[f"_{term.name}_n"] = F.expr(
                f"nullif(_{term.name}_sizes[fold], 0)"
            )
            if not term_index:
                columns["_first_sum"] = F.expr(f"_{term.name}_sums[fold]") - n * mean
        return joined.withColumn("fold", fold).withColumns(columns)

    def build_residual_exprs() -> list[str]:
        """Build one SQL expression per penalty for the residual after the terms fitted so far."""

        def build_effect_expr(term_index: int, name: str, grid_index: int) -> str:
            total = (
                f"_{name}_sums[fold * {len(grid)} + {grid_index}]"
                if term_index
                else "_first_sum"
            )
            return f"zeroifnull({total} / (_{name}_n + {grid[grid_index]}D))"

        indexed_names = list(enumerate(term.name for term, _ in tables))
        grid_indices = range(len(grid))
        return [
            " - ".join(
                ["deviation", *(build_effect_expr(*pair, i) for pair in indexed_names)]
            )
            for i in grid_indices
        ]

    def fit(joined: DataFrame, keys: list[str]) -> DataFrame:
        # The first term has no earlier effects to subtract, so all penalties share one rating sum.
        value_exprs = build_residual_exprs() if tables else ["rating"]
        sums = ", ".join(f"sum({expr})" for expr in value_exprs)
        exploded_fold = F.expr(f"explode({literal_array(range(folds), 'int')})")
        by_fold = (
            with_fold_columns(exploded_fold, joined)
            .filter("fold != own_fold")
            .groupBy(*keys, "fold")
        )
        fits = by_fold.agg(
            F.expr(f"struct(count(*) AS n, array({sums}) AS sums) AS fit")
        )
        fold_map = F.expr("map_from_entries(collect_list(struct(fold, fit))) AS fits")
        zeros = f"array_repeat(0D, {len(value_exprs)})"
        counts = ", ".join(f"zeroifnull(fits[{fold}].n)" for fold in range(folds))
        totals = ", ".join(
            f"coalesce(fits[{fold}].sums, {zeros})" for fold in range(folds)
        )
        array_exprs = f"array({counts}) AS sizes", f"concat({totals}) AS sums"
        return fits.groupBy(keys).agg(fold_map).selectExpr(*keys, *array_exprs)

    def fit_and_score(joined: DataFrame, keys: list[str]) -> DataFrame:
        """Sum the residuals per group and fold.

        ``fit`` covers the training rows, ``held`` the held-out rows, and ``squares`` the squared
        residuals of the held-out rows.
        """
        # Explode each row into one copy per fold, plus one for its squared residuals.
        exploded = joined.withColumn("lane", F.expr(f"explode(sequence(0, {folds}))"))
        with_folds = with_fold_columns(
            F.expr(f"if(lane = {folds}, own_fold, lane)"), exploded
        )
        with_roles = with_folds.withColumn(
            "role", F.expr(f"int(fold = own_fold) + int(lane = {folds})")
        )
        warm_start_filters = (
            f"_{term.name}_n IS NOT NULL" for term, _ in tables if not term.coarse
        )
        filtered = with_roles.filter(
            f"role = 0 OR {' AND '.join(warm_start_filters) or 'true'}"
        )
        sums = ", ".join(
            f"sum(({e}) * if(role = 2, {e}, 1D))" for e in build_residual_exprs()
        )
        totals = F.expr(f"struct(count(*) AS n, array({sums}) AS sums) AS totals")
        role_aggs = (
            F.expr(f"first(totals) FILTER (WHERE role = {role}) AS {name}")
            for role, name in enumerate(["fit", "held", "squares"])
        )
        group_keys = [*keys, "fold"]
        return (
            filtered.groupBy(*group_keys, "role")
            .agg(totals)
            .groupBy(group_keys)
            .agg(*role_aggs)
        )

    def aggregate_by_terms(
        group_terms: Sequence[Term], agg_fn: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        keys = [term.key for term in group_terms]
        joined = join_terms(df, tables, movies, also_keys=keys)
        if all(term.coarse for term in group_terms):
            return agg_fn(joined, keys)
        n_rows = sum(row.n for row in fold_stats)
        return aggregate_by(
            joined, keys[0], lambda part: agg_fn(part, keys), df, n_rows
        )

    for term in terms[:-1]:
        column_names = term.key, f"_{term.name}_sizes", f"_{term.name}_sums"
        tables.append(
            (term, materialize(aggregate_by_terms([term], fit).toDF(*column_names)))
        )

    group_stats = aggregate_by_terms(terms[-1:], fit_and_score).filter(
        "held IS NOT NULL"
    )
    if terms and not terms[-1].coarse:
        group_stats = group_stats.filter("fit IS NOT NULL")
    grid_sql = (
        f"posexplode({literal_array(map(float, grid), 'double')}) AS (slot, penalty)"
    )
    last_effect = F.expr(
        "zeroifnull(fit.sums[slot] / (fit.n + penalty))" if terms else "0D"
    )
    sse_sql = "squares.sums[slot] - 2 * b * held.sums[slot] + held.n * b * b"
    errors = (
        group_stats.selectExpr("*", grid_sql)
        .withColumn("b", last_effect)
        .groupBy("penalty")
        .agg(
            F.expr(f"sqrt(greatest(sum({sse_sql}), 0) / sum(held.n)) AS rmse"),
            F.sum("held.n").alias("n"),
        )
    )
    grid_df = ratings.sparkSession.range(0, 1, 1, 1).selectExpr(grid_sql).drop("slot")
    curve = materialize(grid_df.join(errors, "penalty", "left").fillna(0, ["n"]))
    discard(*(table for _, table in tables))
    best_penalty = curve.agg(best_point()["penalty"]).scalar()
    return curve.withColumn("best", F.col("penalty").eqNullSafe(best_penalty))
