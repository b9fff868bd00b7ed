"""DuckDB reference queries for the feature jobs."""

from halfstar.plans.common_sql import (
    RATINGS_WITH_MOVIES,
    NEAREST_MONTH,
    RAW_GENRES,
    RATING_YEAR,
    GENRE_TAGS,
    RATED_AT,
    RELEASE_YEAR,
    with_model_keys,
)

ENRICHED_RATINGS_SQL = (
    f"SELECT *, movies.movie_id IS NOT NULL AS listed FROM {RATINGS_WITH_MOVIES}"
)

RELEASE_YEARS_SQL = (
    f"SELECT movie_id, title, {RELEASE_YEAR} AS year_released FROM movies"
)

EXPLODED_GENRES_SQL = (
    f"SELECT ratings.*, unnest({RAW_GENRES}) AS genre FROM {RATINGS_WITH_MOVIES}"
)

RATING_CALENDAR_SQL = f"""
SELECT user_id, movie_id, ts,
       {RATED_AT} AS rated_at, {RATING_YEAR} AS rating_year, {NEAREST_MONTH} AS rated_month
FROM ratings
"""

THREE_STAR_DRAMAS_SQL = f"""
SELECT *, {RELEASE_YEAR} AS year_released FROM {RATINGS_WITH_MOVIES}
WHERE rating = 3 AND {RELEASE_YEAR} >= 1960 AND contains(genres, 'Drama')
"""

ACTIVE_USER_RATINGS_SQL = """
SELECT *, count(*) OVER (PARTITION BY user_id) AS user_n FROM ratings QUALIFY user_n >= 500
"""

FEATURE_TABLES_SQL = f"""
SELECT 'train' AS dataset, * FROM ({with_model_keys("ratings")})
UNION ALL
SELECT 'holdout', * FROM ({with_model_keys("holdout_ratings")})
"""

_PRIOR_ROWS_WINDOW = "ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

PAST_FEATURES_SQL = f"""
WITH usable AS (FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
tagged AS (SELECT *, unnest({GENRE_TAGS}) AS genre FROM usable JOIN movies USING (movie_id)),
tastes AS (
    SELECT user_id, movie_id, ts, avg(mean) AS user_genre_mean
    FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id, genre {_PRIOR_ROWS_WINDOW}) AS mean FROM tagged)
    GROUP BY ALL
)
SELECT user_id, movie_id, rating, ts,
       avg(rating) OVER past AS past_mean,
       count(*) OVER of_movie AS movie_n,
       (coalesce(sum(rating) OVER of_movie, 0) + 2.5 * past_mean) / (movie_n + 2.5) AS movie_score,
       count(*) OVER of_user AS user_n,
       avg(rating) OVER of_user AS user_mean,
       ts - max(ts) OVER of_user AS user_gap,
       user_genre_mean
FROM usable LEFT JOIN tastes USING (user_id, movie_id, ts)
WINDOW past AS ({_PRIOR_ROWS_WINDOW}),
       of_movie AS (PARTITION BY movie_id {_PRIOR_ROWS_WINDOW}),
       of_user AS (PARTITION BY user_id {_PRIOR_ROWS_WINDOW})
"""
