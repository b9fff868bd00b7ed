"""Error metrics and their formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.defaults import RATING_SCALE, RMSE_DECIMALS


def residual(prediction: Column | str = "prediction", actual: str = "rating") -> Column:
    """Return the actual rating minus the prediction."""
    return F.col(actual) - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )


def _mean_if_no_nulls(value: Column) -> Column:
    return F.when(F.count(value) == F.count("*"), F.avg(value))


def rmse(prediction: Column | str = "prediction", actual: str = "rating") -> Column:
    """Aggregate: root mean squared error.

    Null if any prediction is null, because skipping those rows would overstate model accuracy.
    """
    error = residual(prediction, actual)
    return F.sqrt(_mean_if_no_nulls(error * error))


def mae(prediction: Column | str = "prediction", actual: str = "rating") -> Column:
    """Aggregate: mean absolute error, or null if any prediction is null."""
    return _mean_if_no_nulls(F.abs(residual(prediction, actual)))


def total(count: Column | str) -> Column:
    """Aggregate: sum of counts, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def pooled_mean(totals: str = "total", counts: str = "n") -> Column:
    """Aggregate: overall mean of pre-aggregated groups, or null if they contain no values."""
    return F.try_divide(F.sum(totals), F.sum(counts))


def rating_moments() -> list[Column]:
    """Aggregates: count ``n``, ``mean`` and population variance ``var`` of the ratings."""
    mean = F.avg("rating").alias("mean")
    variance = F.var_pop("rating").alias("var")
    return [F.count("rating").alias("n"), mean, variance]


def clip_to_scale(prediction: Column | str = "prediction") -> Column:
    """Clip the prediction to the range of the rating scale, preserving nulls."""
    clipped = F.least(
        F.greatest(prediction, F.lit(RATING_SCALE[0])), F.lit(RATING_SCALE[-1])
    )
    return F.when(F.isnotnull(prediction), clipped)


def round_rmse(value: Column | str = "rmse") -> Column:
    """Round an RMSE half to even for display. Compare models before rounding."""
    return F.bround(value, RMSE_DECIMALS)
