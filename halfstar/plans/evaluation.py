"""Model evaluation jobs. The validation set is the holdout set without cold-start rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import residual
from halfstar.models import backtest, evaluation
from halfstar.models.sweep import fit_final_model, fit_movie_user_model
from halfstar.operators.combine import union_with_label
from halfstar.operators.estimates import approx_quantiles
from halfstar.operators.features import rated
from halfstar.sources.tables import read_model_inputs, read_table, read_tables

ERROR_QUANTILES = (0.5, 0.8, 0.9, 0.95, 0.99)


def _predict_movie_user_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    train, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    return evaluation.validation_predictions(fit_movie_user_model(train), holdout)


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of a baseline that always predicts the training mean."""
    return evaluation.mean_baseline(
        *read_tables(spark, data_dir, "ratings", "holdout_ratings")
    )


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie and user model's RMSE on the training, validation and full holdout sets.

    The RMSE is null for a dataset with any missing prediction.
    """
    train, holdout = read_tables(spark, data_dir, "ratings", "holdout_ratings")
    model = fit_movie_user_model(train)
    predictions = {
        "train": model.predict(rated(train)),
        "validation": evaluation.validation_predictions(model, holdout),
        "holdout": model.predict(rated(holdout)),
    }
    summaries = {name: evaluation.error_summary(df) for name, df in predictions.items()}
    return union_with_label("dataset", summaries)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout rating with the final model's four effects, prediction and error."""
    train, holdout, movies = read_model_inputs(spark, data_dir)
    model = fit_final_model(train, movies)
    effect_cols = [f"{term.name}_effect" for term in model.recipe.terms]
    predictions = model.predict(holdout, movies).select(
        *holdout.columns, *effect_cols, "prediction"
    )
    return evaluation.with_errors(predictions)


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's errors with one effect removed or two fitted in swapped order."""
    return evaluation.ablation(*read_model_inputs(spark, data_dir))


def model_gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the statistical significance of each model's gain over the next simpler one."""
    train, holdout, movies = read_model_inputs(spark, data_dir)
    return evaluation.stepwise_gains(train, holdout, movies)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's prediction error using a model trained on all earlier years."""
    return backtest.yearly_backtest(read_table(spark, data_dir, "ratings"))


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout errors with and without regularization, by user or movie rating count."""
    return evaluation.error_by_support(
        *read_tables(spark, data_dir, "ratings", "holdout_ratings")
    )


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's validation errors for each individual genre."""
    train, holdout, movies = read_model_inputs(spark, data_dir)
    model = fit_final_model(train, movies)
    # Lookup joins salt on every integer column, so drop ts to keep it out of their shuffles.
    predictions = evaluation.validation_predictions(model, holdout.drop("ts"), movies)
    return evaluation.error_by_genre(predictions)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings in half-star bins, with and without clipping."""
    return evaluation.calibration(_predict_movie_user_validation(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the movie and user model's absolute validation error."""
    quantiles = approx_quantiles(
        _predict_movie_user_validation(spark, data_dir),
        F.abs(residual()),
        ERROR_QUANTILES,
    )
    return quantiles.withColumnRenamed("estimate", "abs_error")
