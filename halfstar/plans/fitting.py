"""Jobs that fit additive models and return their effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar import defaults
from halfstar.functions.literals import create_single_row_df
from halfstar.models.effects import EffectModel
from halfstar.models.genre import single_genre_effects
from halfstar.models.joint import JointFit, fit_jointly
from halfstar.models.sweep import fit_model
from halfstar.models.terms import FINAL_TERMS, MOVIE_USER, MOVIE_USER_YEAR
from halfstar.models.tuning import tune_model
from halfstar.operators.combine import union_tables
from halfstar.operators.profile import movie_means
from halfstar.sources.store import Store
from halfstar.sources.tables import read_model_inputs, read_table, read_tables


def regularized_movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating and its regularized offset from the global mean."""
    means = movie_means(read_table(spark, data_dir, "ratings"))
    global_mean = means.agg(F.expr("sum(n * mean_rating) / sum(n)")).scalar()
    shrinkage_factor = F.col("n") / (F.col("n") + defaults.MOVIE_PENALTY)
    return means.withColumn(
        "effect", (F.col("mean_rating") - global_mean) * shrinkage_factor
    )


def fit_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie, user and release-year effects in order, each on the previous step's residuals."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    model = fit_model(
        ratings, MOVIE_USER_YEAR, defaults.MOVIE_USER_YEAR_PENALTY, movies
    )
    return model.effect_rows()


def model_single_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one effect per genre rather than per combination, and report the validation RMSE."""
    return single_genre_effects(*read_model_inputs(spark, data_dir))


def publish_final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and publish the movie, user, genres and year model, then reload and return it."""
    train, holdout, movies = read_model_inputs(spark, data_dir)
    version = tune_model(train, holdout, movies=movies).save(Store(spark, output_dir))
    model = EffectModel.load(version)
    mean_df = create_single_row_df(
        spark, term=F.lit("mean"), n=F.lit(model.n), effect=model.mean_column
    )
    penalty = F.lit(model.recipe.penalties[0])
    return union_tables([model.effect_rows(), mean_df]).withColumn("penalty", penalty)


def joint_effects_movie_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit movie and user effects jointly and return each movie's and user's adjusted mean."""
    ratings = read_table(spark, data_dir, "ratings")
    fit = fit_jointly(ratings, MOVIE_USER, defaults.MOVIE_USER_PENALTY)
    model = _publish_fit(fit, Store(spark, output_dir))
    adjusted_mean = (model.mean_column + F.col("effect")).alias("adjusted_mean")
    return model.effects_by_id().select("term", "id", "n", adjusted_mean)


def joint_effects_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Jointly fit movie, user, genres and year effects to minimize the penalized squared error.

    The genres and year effects can trade off against the movie effect with almost no change in
    loss, so convergence is checked on the objective rather than on the effects.
    """
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    penalty = defaults.FINAL_PENALTY
    fit = fit_jointly(ratings, FINAL_TERMS, penalty, movies, objective_tolerance=4e-4)
    return _publish_fit(fit, Store(spark, output_dir)).effect_rows()


def _publish_fit(fit: JointFit, store: Store) -> EffectModel:
    """Publish the model with a ``fit_report`` of the iterations, convergence and objective."""
    report = create_single_row_df(
        store.spark, **{name: F.lit(value) for name, value in fit.report().items()}
    )
    tables = {**fit.model.stored_tables(), "fit_report": report}
    return EffectModel.load(store.publish(tables, notes=fit.model.stored_notes()))
