from datetime import date, datetime

from halfstar.functions import calendar, catalog, metrics
from tests.compare import assert_same_rows


def test_nearest_month_rounds_up_at_exact_midpoint(table):
    cases = [
        (948_023_999, date(2000, 1, 1)),
        (948_024_000, date(2000, 2, 1)),
        (950_615_999, date(2000, 2, 1)),
        (950_616_000, date(2000, 3, 1)),
        (978_307_199, date(2001, 1, 1)),
        (2**31 - 1, date(2038, 2, 1)),
        (None, None),
    ]
    timestamps_df = table([[ts] for ts, _ in cases], "ts bigint")
    assert_same_rows(timestamps_df.select("ts", calendar.nearest_month()), cases)


def test_calendar_functions_use_utc_regardless_of_session_time_zone(table):
    # The second timestamp falls in the spring DST gap of the session time zone.
    timestamps_df = table([[946_684_800], [1_710_037_800]], "ts bigint")
    assert_same_rows(
        timestamps_df.select(
            calendar.utc_time(), calendar.utc_year(), calendar.months_since_epoch()
        ),
        [(datetime(2000, 1, 1), 2000, 360), (datetime(2024, 3, 10, 2, 30), 2024, 650)],
    )


def test_release_year_extracts_first_four_ascii_digits_in_parentheses(table):
    cases = [
        ("2101: A (1984) B (1968)", 1984),
        ("Range (1994-1996) (0042)", 42),
        ("(12345) ( 1994 ) (１９９４)", None),
        ("", None),
        (None, None),
    ]
    titles_df = table([[title] for title, _ in cases], "title string")
    assert_same_rows(titles_df.select("title", catalog.release_year()), cases)


def test_genre_tags_drops_only_empty_and_duplicate_tokens(table):
    genres_df = table([["A||a| A|A"]], "genres string")
    tokens, tags = genres_df.select(
        catalog.split_genres(), catalog.genre_tags()
    ).first()
    assert tokens == ["A", "", "a", " A", "A"]
    assert tags == ["A", "a", " A"]


def test_error_metrics_are_null_if_any_prediction_is_null(table):
    rows = [
        ("whole", 4.0, 1.0),
        ("whole", 1.0, 5.0),
        ("gap", 4.0, 4.0),
        ("gap", 1.0, None),
    ]
    predictions_df = table(rows, "part string, rating double, prediction double")
    assert_same_rows(
        predictions_df.groupBy("part").agg(metrics.rmse(), metrics.mae()),
        [("whole", 12.5**0.5, 3.5), ("gap", None, None)],
    )


def test_reported_rmse_rounds_half_to_even(table):
    rmse_df = table([[0.864825], [0.864835]], "rmse double")
    assert_same_rows(rmse_df.select(metrics.round_rmse()), [[0.86482], [0.86484]])


def test_clipping_preserves_null_predictions(table):
    predictions_df = table([[-1.0], [3.2], [7.0], [None]], "prediction double")
    assert_same_rows(
        predictions_df.select(metrics.clip_to_scale()), [[0.5], [3.2], [5.0], [None]]
    )
