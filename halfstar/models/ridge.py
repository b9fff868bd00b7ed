"""Ridge regression on any number of named binary features, with weights kept in a DataFrame."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.combine import union_tables
from halfstar.operators.grouping import sum_by
from halfstar.operators.lookup import lookup
from halfstar.scratch import discard, materialize


def fit_ridge(groups: DataFrame, penalty: float, tolerance: float = 0.03) -> DataFrame:
    """Fit a ``weight`` per ``feature`` using conjugate gradients with a diagonal preconditioner.

    ``groups`` has one row per distinct ``features`` array, with the example count ``n`` and the
    target sum ``total``. The solver stops when the relative residual norm reaches ``tolerance``.
    """
    exploded = groups.withColumn("feature", F.explode("features"))
    state = materialize(sum_by(exploded.select("feature", "n", "total"), "feature"))
    vectors = state.selectExpr(
        "feature",
        f"n + {penalty}D AS scale",
        "total AS residual",
        "0D weight",
        "0D direction",
    )
    sq_norm_sql = "zeroifnull(sum(residual * residual / scale))"
    sq_norm = vectors.selectExpr(sq_norm_sql).first()[0]
    prev_sq_norm = math.inf
    threshold = tolerance**2 * sq_norm
    while sq_norm > threshold:
        direction = F.expr(f"residual / scale + {sq_norm / prev_sq_norm}D * direction")
        with_direction = vectors.withColumn("direction", direction)
        prev_state = state
        state = materialize(_with_matvec_product(with_direction, exploded, penalty))
        discard(prev_state)
        step_size = sq_norm / state.selectExpr("sum(direction * product)").first()[0]
        updates = {
            "weight": F.expr(f"weight + {step_size}D * direction"),
            "residual": F.expr(f"residual - {step_size}D * product"),
        }
        vectors = state.withColumns(updates).drop("product")
        sq_norm, prev_sq_norm = vectors.selectExpr(sq_norm_sql).first()[0], sq_norm
    return vectors.select("feature", "weight")


def _with_matvec_product(
    vectors: DataFrame, exploded: DataFrame, penalty: float
) -> DataFrame:
    """Add ``product``, the normal-equations matrix multiplied by the ``direction`` vector."""
    joined = lookup(exploded, vectors.select("feature", "direction"), "feature")
    group_products = joined.groupBy("features").agg(
        F.expr("sum(n * direction) AS product")
    )
    data_terms = group_products.selectExpr("explode(features) AS feature", "product")
    penalty_terms = vectors.withColumn("product", F.col("direction") * penalty)
    return sum_by(union_tables([penalty_terms, data_terms]), "feature")
