"""Extend the movie and user model with individual genre tags instead of genre combinations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import MOVIE_USER_PENALTY
from halfstar.functions.catalog import genre_tags
from halfstar.functions.literals import literal_array_element
from halfstar.functions.metrics import residual, rmse
from halfstar.models.effects import EffectModel
from halfstar.models.evaluation import validation_predictions
from halfstar.models.sweep import fit_model
from halfstar.models.terms import MOVIE, MOVIE_USER
from halfstar.operators.features import explode_genre_tags, rated
from halfstar.operators.lookup import Lookup, lookup, lookup_all
from halfstar.operators.spreading import aggregate_by, task_count
from halfstar.scratch import materialize

GENRE_PREFERENCE_GRID = tuple(5.0 * step for step in range(1, 11))


def single_genre_effects(
    train: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    penalty: float = MOVIE_USER_PENALTY,
) -> DataFrame:
    """Fit a regularized effect per tag on the movie and user model's residuals.

    Returns the effects with the extended model's validation RMSE. A movie contributes the mean
    effect of its tags to a prediction, or 0 if it has none.
    """
    base_model = fit_model(train, MOVIE_USER, penalty)
    by_movie = base_model.predict(rated(train)).groupBy("movie_id")
    residual_sums = materialize(
        by_movie.agg(F.count("*").alias("n"), F.sum(residual()).alias("total"))
    )
    exploded = explode_genre_tags(residual_sums, movies)
    effects = materialize(
        exploded.groupBy("genre").agg(
            F.sum("n").alias("n"),
            (F.sum("total") / (F.sum("n") + penalty)).alias("effect"),
        )
    )

    effects_by_movie = lookup(exploded, effects.drop("n"), "genre").groupBy("movie_id")
    tag_means = materialize(effects_by_movie.agg(F.avg("effect").alias("tag_effect")))
    scored = lookup(validation_predictions(base_model, holdout), tag_means, "movie_id")
    rmse_df = scored.agg(rmse(F.expr("prediction + zeroifnull(tag_effect)")))
    return effects.withColumn("rmse", rmse_df.scalar())


def compute_user_tag_stats(
    train: DataFrame, movie_tags: DataFrame, base_model: EffectModel
) -> DataFrame:
    """Compute the rating count ``tag_n`` and residual sum ``tag_total`` per user and tag.

    ``movie_tags`` has a ``tags`` array per movie. Residuals are relative to the global mean plus
    the movie effect, so the sum still includes the user effect.
    """
    movie_lookups = [
        Lookup(base_model.tables[MOVIE].select("movie_id", "effect"), "movie_id"),
        Lookup(movie_tags.select("movie_id", "tags"), "movie_id"),
    ]
    ratings = rated(train)
    residual_col = residual(base_model.mean_column + F.col("effect")).alias("excess")
    residuals = lookup_all(ratings, movie_lookups).select(
        "user_id", "tags", residual_col
    )

    def aggregate_by_tag(df: DataFrame) -> DataFrame:
        by_tag = df.withColumn("genre", F.explode("tags")).groupBy("user_id", "genre")
        return by_tag.agg(
            F.count("*").alias("tag_n"), F.sum("excess").alias("tag_total")
        )

    return aggregate_by(residuals, "user_id", aggregate_by_tag, ratings, base_model.n)


def genre_preference_curve(
    train: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    grid: Sequence[float] = GENRE_PREFERENCE_GRID,
    base_penalty: float = MOVIE_USER_PENALTY,
) -> DataFrame:
    """Compute validation RMSE per ``penalty`` after adding per-user genre preferences.

    A preference (``taste``) is the regularized mean residual of the movie and user model over the
    user's ratings with that tag. A prediction adds the user's mean preference for the movie's tags.
    """
    base_model = fit_model(train, MOVIE_USER, base_penalty)
    movie_tags = movies.select("movie_id", genre_tags().alias("tags"))
    user_tag_stats = materialize(compute_user_tag_stats(train, movie_tags, base_model))

    # The preference is constant per user-movie pair, so pre-aggregate its errors into three sums.
    error = residual()
    pair_stats = materialize(
        validation_predictions(base_model, holdout)
        .groupBy("user_id", "movie_id", "user_effect")
        .agg(
            F.count("*").alias("n"),
            F.sum(error).alias("e1"),
            F.sum(error * error).alias("e2"),
        )
    )
    joined = lookup(
        explode_genre_tags(pair_stats, movies, keep_untagged=True),
        user_tag_stats,
        ["user_id", "genre"],
    )
    preferences_sql = ", ".join(
        f"avg(zeroifnull((tag_total - tag_n * user_effect) / (tag_n + {penalty}D)))"
        for penalty in grid
    )
    return (
        joined.repartition(
            task_count(train.sparkSession, pair_stats.count()), "user_id", "movie_id"
        )
        .groupBy(*pair_stats.columns)
        .agg(F.expr(f"array({preferences_sql}) AS tastes"))
        .selectExpr("n", "e1", "e2", "posexplode(tastes) AS (slot, taste)")
        .unionByName(
            train.sparkSession.range(0, len(grid), 1, 1).selectExpr("int(id) AS slot"),
            allowMissingColumns=True,
        )
        .groupBy(literal_array_element(map(float, grid), "slot").alias("penalty"))
        .agg(
            F.expr(
                "sqrt(sum(e2 - 2 * taste * e1 + n * taste * taste) / sum(n)) AS rmse"
            )
        )
    )
