"""Constants of the ratings study, used as default values for operator parameters."""

from fractions import Fraction

# The rating scale: half stars from 0.5 to 5.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Fraction of ratings held out for validation, and the seed for all random operations.
HOLDOUT_FRACTION = Fraction(1, 10)
SEED = 1

# Parameters for the data profiling tables.
MAIN_GENRES = ("Drama", "Comedy", "Thriller", "Romance")
COUNTED_RATINGS = (0.0, 3.0)
ACTIVE_USER_MIN_RATINGS = 500
FIRST_RELEASE_YEAR = 1960
HISTOGRAM_BINS = 20

# Ratings at or above this threshold count as "liked".
MIN_LIKED_RATING = 4.0

# Inclusive regularization grids: 0 to 15 by 0.25, and 4 to 5.5 by 0.1 for the final model.
COARSE_GRID = tuple(step / 4 for step in range(61))
FINE_GRID = tuple(step / 10 for step in range(40, 56))

# Regularization penalties for each model, used when a job doesn't tune them.
MOVIE_PENALTY = 2.5
MOVIE_USER_PENALTY = 5.25
MOVIE_USER_YEAR_PENALTY = 5.0
FINAL_PENALTY = 4.9

# A model passes if its validation RMSE is below the target. Reports show five decimal places.
TARGET_RMSE = 0.8649
RMSE_DECIMALS = 5
