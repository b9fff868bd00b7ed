"""DuckDB reference queries for the data profiling jobs."""

from halfstar.plans.common_sql import (
    RATINGS_WITH_MOVIES,
    RAW_GENRES,
    RATING_YEAR,
    RELEASE_YEAR,
)

_MAIN_GENRES = "(VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) main(genre)"

_COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
}

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{dataset}' AS dataset, '{column}' AS column_name, '{dtype}' AS dtype,
       count(*) AS n_rows, 6 AS n_columns, count(*) - count({column}) AS n_null
FROM {table} LEFT JOIN movies USING (movie_id)
"""
    for dataset, table in [("train", "ratings"), ("holdout", "holdout_ratings")]
    for column, dtype in _COLUMN_TYPES.items()
)

PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY user_id, movie_id, ts NULLS LAST, rating NULLS LAST))::INTEGER
           AS place, *
FROM {RATINGS_WITH_MOVIES}
QUALIFY place <= 6
"""

QUALITY_AUDIT_SQL = f"""
WITH counts AS (
    SELECT count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (ts IS NULL) AS null_ts,
           count(*) FILTER (rating NOT BETWEEN 0.5 AND 5 OR rating % 0.5 <> 0) AS off_scale,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
           count(*) - count(DISTINCT (user_id, ratings.movie_id)) AS repeated_pair,
           count(*) - count(movies.movie_id) AS unlisted_movie,
           count(movies.movie_id) FILTER (genres IS NULL OR genres = '') AS no_genres,
           count(movies.movie_id) FILTER ({RELEASE_YEAR} IS NULL) AS no_release_year,
           count(*) FILTER ({RATING_YEAR} < {RELEASE_YEAR}) AS before_release
    FROM {RATINGS_WITH_MOVIES}
)
SELECT problem, n, n / (SELECT nullif(count(*), 0) FROM ratings) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME problem VALUE n)
"""

COUNTED_RATINGS_SQL = """
SELECT wanted::DOUBLE AS rating, (SELECT count(*) FROM ratings WHERE ratings.rating = wanted) AS n
FROM (VALUES (0), (3)) v(wanted)
"""

DISTINCT_COUNTS_SQL = f"""
SELECT count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT [title]) AS n_titles,
       printf('The ratings cover %d movies and %d users', n_movies, n_users) AS summary
FROM {RATINGS_WITH_MOVIES}
"""

GENRE_PATTERN_COUNTS_SQL = f"""
SELECT genre, (SELECT count(*) FROM {RATINGS_WITH_MOVIES} WHERE contains(genres, genre)) AS n FROM {_MAIN_GENRES}
"""

ACTIVITY_COUNTS_SQL = """
SELECT 'movie' AS kind, movie_id AS id, count(*) AS n FROM ratings GROUP BY movie_id
UNION ALL
SELECT 'user', user_id, count(*) FROM ratings GROUP BY user_id
"""

RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n, n / sum(n) OVER () AS share,
       (row_number() OVER (ORDER BY n DESC, rating NULLS LAST))::INTEGER AS place
FROM ratings
GROUP BY rating
"""

TOP_TITLES_SQL = f"""
SELECT title, count(*) AS n, (rank() OVER (ORDER BY n DESC))::INTEGER AS place
FROM {RATINGS_WITH_MOVIES} GROUP BY title QUALIFY place <= 10
"""

TOP_RATING_VALUES_SQL = """
SELECT rating, count(*) AS n, (rank() OVER (ORDER BY n DESC))::INTEGER AS place
FROM ratings GROUP BY rating QUALIFY place <= 5
"""

ACTIVE_USER_GENRES_SQL = f"""
WITH pieces AS (
    SELECT unnest({RAW_GENRES}) AS genre FROM {RATINGS_WITH_MOVIES}
    WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) >= 500)
)
SELECT genre, count(*) AS n,
       (row_number() OVER (ORDER BY n DESC, genre NULLS LAST))::INTEGER AS place
FROM pieces
GROUP BY genre
"""

GENRE_LEVELS_SQL = f"""
SELECT genres, count(*) AS n,
       (row_number() OVER (ORDER BY genres))::INTEGER AS value_level,
       (row_number() OVER (ORDER BY n DESC, genres))::INTEGER AS count_level
FROM {RATINGS_WITH_MOVIES}
WHERE genres IS NOT NULL
GROUP BY genres
"""

_HISTOGRAM_TEMPLATE = """
WITH sizes AS (SELECT log10(count(*)) AS x FROM ratings GROUP BY {key}),
width AS (SELECT coalesce(nullif((max(x) - min(x)) / 19, 0), 0.1) AS w FROM sizes),
slots AS (SELECT ceil(x / w - 0.5 - 1e-8)::BIGINT AS k FROM sizes, width),
axis AS (SELECT unnest(generate_series(min(k), max(k))) AS k, min(k) AS first FROM slots)
SELECT (k - first)::INTEGER AS bin, pow(10, (k - 0.5) * w) AS lo, pow(10, (k + 0.5) * w) AS hi,
       (SELECT count(*) FROM slots WHERE slots.k = axis.k) AS n
FROM axis, width
"""

MOVIE_HISTOGRAM_SQL = _HISTOGRAM_TEMPLATE.format(key="movie_id")

USER_HISTOGRAM_SQL = _HISTOGRAM_TEMPLATE.format(key="user_id")

EXPLORATION_REPORT_SQL = f"""
WITH joined AS (SELECT * FROM {RATINGS_WITH_MOVIES}),
members AS (
    SELECT 'all' AS section, NULL::VARCHAR AS label, NULL::DOUBLE AS number, * FROM joined
    UNION ALL
    SELECT 'rating', NULL, rating, * FROM joined
    UNION ALL
    SELECT 'top_title', joined.title, NULL, joined.*
    FROM joined JOIN ({TOP_TITLES_SQL}) top ON joined.title IS NOT DISTINCT FROM top.title
    UNION ALL
    SELECT 'genre', genre, NULL, joined.* FROM joined JOIN {_MAIN_GENRES} ON contains(genres, genre)
    UNION ALL
    SELECT 'rating_year', NULL, {RATING_YEAR}, * FROM joined WHERE ts IS NOT NULL
    UNION ALL
    SELECT 'release_year', NULL, {RELEASE_YEAR}, * FROM joined WHERE {RELEASE_YEAR} >= 1960
)
SELECT section, label, number, count(*) AS n, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM members
GROUP BY section, label, number
"""

FREQUENT_TITLES_SQL = f"""
WITH counts AS (SELECT title, count(*) AS approx_n FROM {RATINGS_WITH_MOVIES} GROUP BY title)
SELECT *, (sum(approx_n) OVER ())::BIGINT AS n_total
FROM counts
QUALIFY title IS NOT NULL AND approx_n >= 0.0025 * n_total
"""
