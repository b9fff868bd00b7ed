"""Tests against hand-calculated expected results.

The training ratings have a mean of 3. Without regularization, the effects are +1 for movie 1, -1 for
movie 2, +0.75 for user 1 and -0.75 for user 2. The row residuals are +0.25, -0.25, -0.25 and +0.25.
"""

from math import log2, sqrt

import pytest

from halfstar.models.backtest import yearly_backtest
from halfstar.models.cross_validation import cross_validate
from halfstar.models.evaluation import error_by_support, stepwise_gains
from halfstar.models.genre import single_genre_effects, genre_preference_curve
from halfstar.models.terms import MOVIE, ModelSpec
from halfstar.operators.audit import quality_audit, split_audit
from halfstar.operators.history import build_history_tables, with_history_features
from tests.compare import assert_same_rows

TS_IN_1971 = 40_000_000
TRAIN = [(1, 1, 5.0, 0), (1, 2, 2.5, 0), (2, 1, 3.0, 0), (2, 2, 1.5, 0)]
HOLDOUT = [(1, 1, 4.0, TS_IN_1971), (2, 2, 1.0, TS_IN_1971), (3, 1, 5.0, TS_IN_1971)]


@pytest.fixture
def train(table):
    return table(TRAIN, "ratings")


@pytest.fixture
def holdout(table):
    return table(HOLDOUT, "ratings")


@pytest.fixture
def movies(table):
    return table([(1, "One (1971)", "A|B"), (2, "Two", "B"), (3, None, "")], "movies")


def root_mean_square(*errors):
    return sqrt(sum(error**2 for error in errors) / len(errors))


def test_backtest(train, holdout):
    expected = (
        1971,
        4,
        3,
        1,
        root_mean_square(0.75, 0.25, 1),
        root_mean_square(1, 2, 2),
    )
    assert_same_rows(yearly_backtest(train.union(holdout), penalty=0.0), [expected])


def test_error_by_support(train, holdout):
    # With penalty 2, the movie effects have magnitude 0.5 and the user effects 0.375.
    expected = [
        ("user", 0, 1, 1.0, 1.5),
        ("user", 1, 2, root_mean_square(0.75, 0.25), root_mean_square(0.125, 1.125)),
        (
            "movie",
            1,
            3,
            root_mean_square(0.75, 0.25, 1),
            root_mean_square(0.125, 1.125, 1.5),
        ),
    ]
    assert_same_rows(error_by_support(train, holdout, penalty=2.0), expected)


def test_stepwise_gain_from_movie_effect(train, holdout):
    # The two users' squared errors fall from 1 to 0 and from 4 to 1.
    gains = stepwise_gains(
        train, holdout, recipes=[ModelSpec(), ModelSpec.of([MOVIE], 0)]
    )
    assert_same_rows(gains, [("movie", "mean", 2, 2.0, 1.0)])


def test_single_genre_effects(train, holdout, movies):
    # With penalty 2, the residuals sum to 1 for movie 1 and -1 for movie 2.
    rmse = root_mean_square(0.125 - 0.25 / 2, 1.125)
    result = single_genre_effects(train, holdout, movies, penalty=2.0)
    assert_same_rows(result, [("A", 2, 0.25, rmse), ("B", 4, 0.0, rmse)])


def test_genre_preference_curve(train, holdout, movies):
    # User 1's preference for genre A is 0.25 / (1 + 4). Each user's genre B residuals sum to zero.
    result = genre_preference_curve(
        train, holdout, movies, grid=[4.0], base_penalty=0.0
    )
    assert_same_rows(result, [(4.0, root_mean_square(0.75 + 0.05 / 2, 0.25))])


def test_cross_validation(table):
    # Training on fold 0 scores fold 1's single row; training on fold 1 scores only the pair rated 5.
    result = cross_validate(
        table([*TRAIN, (1, 1, 4.0, 1)], "ratings"), grid=[0, 2], folds=3
    )
    rmses = root_mean_square(0.75, 1), root_mean_square(0.125, 1)
    assert_same_rows(result, [(0.0, rmses[0], 2, False), (2.0, rmses[1], 2, True)])


def test_spark_job_count_does_not_scale_with_folds(spark, table):
    ratings = table([(*row[:3], ts) for row in TRAIN for ts in range(12)], "ratings")
    job_counts = []
    for folds in (2, 12):
        spark.sparkContext.setJobGroup(f"{folds} folds", "")
        cross_validate(ratings, grid=[1], folds=folds)
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{folds} folds"))
        )
    assert job_counts[1] <= job_counts[0] + 1


def test_quality_audit(table, movies):
    rows = [
        *TRAIN,
        TRAIN[0],
        (1, 2, None, None),
        (5, 3, 3.25, 0),
        (5, 9, 0.0, TS_IN_1971),
    ]
    issue_counts = {
        "null_rating": 1,
        "null_ts": 1,
        "off_scale": 2,
        "repeated_row": 1,
        "repeated_pair": 2,
        "unlisted_movie": 1,
        "no_genres": 1,
        "no_release_year": 4,
        "before_release": 3,
    }
    expected = [(issue, n, n / 8) for issue, n in issue_counts.items()]
    assert_same_rows(quality_audit(table(rows, "ratings"), movies), expected)


def test_split_audit(table):
    train = table([(1, 1, 5.0, 0), (2, 2, None, 0)], "ratings")
    holdout = table(
        [(1, 2, 5.0, 0), (2, 2, 5.0, 0), (3, 3, 5.0, 0), (1, 4, 1.0, 0)], "ratings"
    )
    expected = [
        (5.0, 1, 3, 0.75, 1, 1, 1),
        (1.0, 0, 1, 1.0, 0, 1, 0),
        (None, 1, 0, 0.0, 0, 0, 0),
    ]
    assert_same_rows(split_audit(train, holdout), expected)


def test_history_features_use_only_earlier_ratings(table, movies):
    ratings = table([*TRAIN, (1, 1, 4.0, TS_IN_1971), (1, 1, None, 5)], "ratings")
    expected = [(*row, None, 0, None, 0, None, None, None) for row in TRAIN]
    expected.append(
        (1, 1, 4.0, TS_IN_1971, 3.0, 2, 3.5, 2, 3.75, TS_IN_1971, (5 + 3.75) / 2)
    )
    assert_same_rows(
        with_history_features(
            ratings, build_history_tables(ratings, movies), penalty=2
        ),
        expected,
    )
