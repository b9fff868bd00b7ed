"""Model evaluation metrics, overall and by data slice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar import defaults
from halfstar.functions.catalog import genre_tags
from halfstar.functions.metrics import clip_to_scale, mae, residual, rmse
from halfstar.models.effects import EffectModel
from halfstar.models.sweep import Sweep
from halfstar.models.terms import (
    FINAL_TERMS,
    GENRES,
    MOVIE,
    MOVIE_USER,
    USER,
    YEAR,
    ModelSpec,
    Term,
)
from halfstar.models.tuning import spec_name_at
from halfstar.operators.features import rated
from halfstar.operators.split import filter_warm_start_rows

# The study's five models with their default penalties, in order of increasing complexity.
STUDY_SPECS = (
    ModelSpec(),
    ModelSpec.of([MOVIE], defaults.MOVIE_PENALTY),
    ModelSpec.of([MOVIE, USER], defaults.MOVIE_USER_PENALTY),
    ModelSpec.of([MOVIE, USER, YEAR], defaults.MOVIE_USER_YEAR_PENALTY),
    ModelSpec.of(FINAL_TERMS, defaults.FINAL_PENALTY),
)

# The final model, its leave-one-term-out variants, and its first or last two terms swapped.
ABLATIONS = (
    FINAL_TERMS,
    *(
        tuple(term for term in FINAL_TERMS if term != omitted)
        for omitted in FINAL_TERMS
    ),
    (USER, MOVIE, GENRES, YEAR),
    (MOVIE, USER, YEAR, GENRES),
)


def mean_baseline(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return one row: training and validation counts, the training mean ``mu`` and its ``rmse``."""
    train = rated(train)
    stats = train.agg(F.expr("struct(count(*) AS n, avg(rating) AS mu)")).scalar()
    predictions = filter_warm_start_rows(rated(holdout), train).withColumn(
        "prediction", stats["mu"]
    )
    return error_summary(predictions).select(
        stats["n"].alias("n_train"),
        F.col("n").alias("n_validation"),
        stats["mu"].alias("mu"),
        "rmse",
    )


def validation_predictions(
    model: EffectModel, holdout: DataFrame, movies: DataFrame | None = None
) -> DataFrame:
    """Predict the rated holdout rows whose user and movie were seen in training."""
    return model.predict(rated(holdout), movies, known_only=True)


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add each row's ``residual`` and ``squared_error``."""
    error = residual()
    return predictions.withColumns({"residual": error, "squared_error": error * error})


def error_summary(predictions: DataFrame) -> DataFrame:
    """Return one row: ``n``, ``n_missing`` (null predictions), and ``rmse`` if none are missing."""
    n_missing = F.count_if(F.isnull("prediction")).alias("n_missing")
    return predictions.agg(F.count("*").alias("n"), n_missing, rmse().alias("rmse"))


def error_by_genre(predictions: DataFrame) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``mae`` per genre tag. A row counts toward each of its tags."""
    exploded = predictions.withColumn("genre", F.explode(genre_tags()))
    return exploded.groupBy("genre").agg(
        F.count("*").alias("n"), rmse().alias("rmse"), mae().alias("mae")
    )


def calibration(predictions: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Compare predicted and actual ratings per prediction bin, with raw and clipped RMSE."""
    bin_start = F.floor(F.col("prediction") / bin_width) * bin_width
    return predictions.groupBy(bin_start.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
        rmse().alias("rmse"),
        rmse(clip_to_scale()).alias("clipped_rmse"),
    )


def error_by_support(
    train: DataFrame, holdout: DataFrame, penalty: float = defaults.MOVIE_USER_PENALTY
) -> DataFrame:
    """Compute holdout RMSE with and without regularization, by user or movie training row count.

    ``support`` is the number of training rows rounded down to a power of ten, or 0 for none.
    """
    sweep = Sweep(
        train, [ModelSpec.of(MOVIE_USER, 0), ModelSpec.of(MOVIE_USER, penalty)]
    )
    unpivoted = sweep.predict(holdout).selectExpr(
        "*", "stack(2, 'user', user_n, 'movie', movie_n) AS (kind, trained_on)"
    )
    support = F.expr("zeroifnull(bigint(pow(10, length(string(trained_on)) - 1)))")
    return unpivoted.groupBy("kind", support.alias("support")).agg(
        F.count("*").alias("n"),
        rmse(F.get("predictions", 0)).alias("rmse_plain"),
        rmse(F.get("predictions", 1)).alias("rmse_regularized"),
    )


def stepwise_gains(
    train: DataFrame,
    holdout: DataFrame,
    movies: DataFrame | None = None,
    recipes: Sequence[ModelSpec] = STUDY_SPECS,
) -> DataFrame:
    """Compute each model's reduction in validation MSE relative to the previous model.

    ``se`` is the standard error of that ``gain``. Both models score the same rows, and a user's
    ratings aren't independent, so it is computed from paired differences clustered by user.
    """
    scored = Sweep(train, recipes, movies).predict(holdout.drop("ts"), known_only=True)
    squared_errors = [f"pow(rating - predictions[{i}], 2)" for i in range(len(recipes))]
    reductions_sql = ", ".join(
        f"struct({i} AS recipe, sum({squared_errors[i - 1]} - {squared_errors[i]}) AS saved)"
        for i in range(1, len(recipes))
    )
    per_user = (
        scored.groupBy("user_id")
        .agg(
            F.expr("double(count(*)) AS n"),
            F.expr(f"array({reductions_sql}) AS savings"),
        )
        .selectExpr("n", "inline(savings)")
    )
    gain = "(sum(saved) / sum(n))"
    # The sum over users of (saved - gain * n) ** 2, expanded so it can be computed in one pass.
    sum_of_squares = f"sum(saved * saved) - 2 * {gain} * sum(saved * n) + pow({gain}, 2) * sum(n * n)"
    variance = f"greatest({sum_of_squares}, 0) * try_divide(count(*), count(*) - 1)"
    return per_user.groupBy(
        spec_name_at(recipes).alias("model"),
        spec_name_at(recipes, "recipe - 1").alias("baseline"),
    ).agg(
        F.expr("bigint(sum(n)) AS n"),
        F.expr(f"{gain} AS gain"),
        F.expr(f"sqrt({variance}) / sum(n) AS se"),
    )


def ablation(
    train: DataFrame,
    holdout: DataFrame,
    movies: DataFrame | None = None,
    variants: Sequence[Sequence[Term]] = ABLATIONS,
    penalty: float = defaults.FINAL_PENALTY,
) -> DataFrame:
    """Compute training and validation RMSE for each list of terms, scored on the same rows."""
    sweep = Sweep(train, [ModelSpec.of(terms, penalty) for terms in variants], movies)
    train_errors = sweep.training_errors().selectExpr("recipe", "rmse AS train_rmse")
    joined = train_errors.join(sweep.errors(holdout), "recipe")
    return joined.select(
        spec_name_at(sweep.recipes).alias("model"), "train_rmse", "rmse"
    )
