"""Cold-start prior that predicts an unrated movie's rating from its genres and release year."""

from __future__ import annotations

from dataclasses import dataclass
from statistics import mean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import RATING_SCALE
from halfstar.functions.catalog import genre_tags, release_year
from halfstar.functions.metrics import clip_to_scale, pooled_mean
from halfstar.models.ridge import fit_ridge
from halfstar.operators.grouping import rating_totals
from halfstar.operators.lookup import lookup
from halfstar.scratch import discard, materialize, ensure_size_stats
from halfstar.sources.store import Store, Version

PRIOR_PENALTY = 10.0


def _features() -> Column:
    """Build a feature array of genre tags, release year and decade (a fallback for sparse years)."""
    # The pipe prefix avoids collisions with genre tags, which never contain a pipe.
    year = release_year()
    decade = F.floor(release_year() / 10) * 10
    date_features = F.array(
        F.format_string("|%d", year), F.format_string("|%ds", decade)
    )
    return F.concat(F.coalesce(genre_tags(), F.array()), date_features).alias(
        "features"
    )


@dataclass(frozen=True)
class MoviePrior:
    """Linear model with intercept ``base`` and feature ``weights``. Unseen features contribute 0."""

    base: float
    weights: DataFrame

    def predict(self, movies: DataFrame) -> DataFrame:
        """Add ``prior_rating``, which is within the rating scale even if tags or year are missing."""
        exploded = (
            movies.select(_features())
            .distinct()
            .withColumn("feature", F.explode("features"))
        )
        prior = clip_to_scale(F.zeroifnull(F.sum("weight")) + self.base).alias(
            "prior_rating"
        )
        priors = (
            lookup(exploded, self.weights, "feature").groupBy("features").agg(prior)
        )
        featurized = movies.select("*", _features())
        return lookup(featurized, ensure_size_stats(priors), "features").drop(
            "features"
        )

    def save(self, store: Store) -> Version:
        """Publish the prior to ``store`` and return the new version."""
        return store.publish({"weights": self.weights}, notes={"base": self.base})

    @classmethod
    def load(cls, version: Version) -> MoviePrior:
        """Load a prior published by `save`."""
        return cls(version.notes["base"], version.read("weights"))


def fit_movie_prior(
    means: DataFrame, movies: DataFrame, penalty: float = PRIOR_PENALTY
) -> MoviePrior:
    """Fit the prior on `movie_means`, weighting movies equally so popular ones don't dominate.

    If no movie in the catalog has ratings, the prior is the midpoint of the rating scale.
    """
    examples = movies.join(means, "movie_id").withColumnRenamed("mean_rating", "rating")
    groups = materialize(rating_totals(examples, _features()))
    base = groups.agg(F.coalesce(pooled_mean(), F.lit(mean(RATING_SCALE)))).first()[0]
    weights = fit_ridge(
        groups.withColumn("total", F.col("total") - F.col("n") * base), penalty
    )
    discard(groups)
    return MoviePrior(base, weights)
