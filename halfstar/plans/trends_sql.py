"""DuckDB reference queries for the trend jobs."""

from halfstar.plans.common_sql import (
    RATINGS_WITH_MOVIES,
    NEAREST_MONTH,
    RATING_YEAR,
    GENRE_TAGS,
    RATED_AT,
    RELEASE_YEAR,
)

_IS_COMPLETE = "rating IS NOT NULL AND ts IS NOT NULL"

YEARLY_MEANS_SQL = f"""
SELECT {RATING_YEAR} AS rating_year, count(*) AS n, avg(rating) AS mean_rating
FROM ratings WHERE {_IS_COMPLETE} GROUP BY rating_year
"""

RELEASE_YEAR_PROFILE_SQL = f"""
SELECT {RELEASE_YEAR} AS year_released, count(*) AS n, avg(rating) AS mean_rating
FROM {RATINGS_WITH_MOVIES} WHERE {RELEASE_YEAR} >= 1960 GROUP BY year_released
"""

MONTHLY_TREND_SQL = f"""
SELECT {NEAREST_MONTH} AS rated_month, count(*) AS n, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating,
       avg((rating IN (0.5, 1.5, 2.5, 3.5, 4.5))::INTEGER) AS half_star_share
FROM ratings WHERE {_IS_COMPLETE} GROUP BY rated_month
"""

GENRE_YEAR_SUMMARY_SQL = f"""
WITH periods AS (
    SELECT *, unnest([{RATING_YEAR}, NULL]) AS rating_year FROM {RATINGS_WITH_MOVIES} WHERE {_IS_COMPLETE}
),
sized AS (SELECT *, count(*) OVER (PARTITION BY rating_year) AS period_n FROM periods),
tagged AS (SELECT *, unnest({GENRE_TAGS}) AS genre FROM sized)
SELECT genre, rating_year, count(*) AS n, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, n / max(period_n) AS share
FROM tagged
GROUP BY genre, rating_year
"""

MOVIE_AGE_SQL = f"""
SELECT {RATING_YEAR} - {RELEASE_YEAR} AS age, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM {RATINGS_WITH_MOVIES} WHERE {_IS_COMPLETE} AND {RELEASE_YEAR} IS NOT NULL GROUP BY age
"""

# Given points(series, px, py), use Cramer's rule to compute each point's smoother coefficient l in
# the fit at x. Evaluated on an 80-step grid per series and at the data points (where step is null).
_SMOOTHER_MATRIX_CTES = """
extent AS (
    SELECT series, min(px) AS first, max(px) AS last, count(*) AS n FROM points GROUP BY series
),
targets AS (
    SELECT series, n, (range + 1)::INTEGER AS step, first + (last - first) * range / 79 AS x
    FROM extent, range(80)
    UNION ALL
    SELECT series, n, NULL, px FROM extent JOIN points USING (series)
),
weighted AS (
    SELECT *, px - x AS d,
           nth_value(abs(px - x), floor(0.75 * n)::INT) OVER (
               PARTITION BY series, step, x ORDER BY abs(px - x)
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS h,
           CASE WHEN abs(d) < h THEN pow(1 - pow(abs(d) / h, 3), 3) ELSE 0 END AS w
    FROM targets JOIN points USING (series)
    WHERE {wanted}
),
moments AS (
    SELECT *, sum(w) OVER t AS s0, sum(w * d) OVER t AS s1, sum(w * pow(d, 2)) OVER t AS s2,
           sum(w * pow(d, 3)) OVER t AS s3, sum(w * pow(d, 4)) OVER t AS s4,
           count(*) FILTER (w > 0) OVER t AS support
    FROM weighted
    WINDOW t AS (PARTITION BY series, step, x)
),
influence AS (
    SELECT *, s2 * s4 - s3 * s3 AS c0, s2 * s3 - s1 * s4 AS c1, s1 * s3 - s2 * s2 AS c2,
           CASE WHEN support >= 3
                THEN w * (c0 + c1 * d + c2 * d * d) / (c0 * s0 + c1 * s1 + c2 * s2) END AS l
    FROM moments
)"""

YEARLY_TREND_SQL = f"""
WITH points AS (
    SELECT 0 AS series, rating_year::DOUBLE AS px, mean_rating AS py FROM ({YEARLY_MEANS_SQL})
),
{_SMOOTHER_MATRIX_CTES.format(wanted="n >= 2")},
at_points AS (
    SELECT pow(max(py) FILTER (d = 0) - sum(l * py), 2) AS square,
           1 - 2 * max(l) FILTER (d = 0) + sum(l * l) AS freedom
    FROM influence WHERE step IS NULL GROUP BY x
),
noise AS (
    SELECT CASE WHEN count(square) = count(*) AND sum(freedom) >= 1e-9
                THEN sum(square) / sum(freedom) END AS variance
    FROM at_points
)
SELECT step, x, sum(l * py) AS fit, sqrt(sum(l * l) * max(variance)) AS se
FROM influence, noise WHERE step IS NOT NULL GROUP BY step, x
"""

GENRE_TRENDS_SQL = f"""
WITH tagged AS (SELECT *, unnest({GENRE_TAGS}) AS series FROM {RATINGS_WITH_MOVIES} WHERE {_IS_COMPLETE}),
points AS (
    SELECT series, date_diff('month', TIMESTAMP '1970-01-01', {RATED_AT})::DOUBLE AS px,
           avg(rating) AS py
    FROM tagged GROUP BY series, px
),
{_SMOOTHER_MATRIX_CTES.format(wanted="n >= 8 AND step IS NOT NULL")}
SELECT series AS genre, step, x, sum(l * py) AS fit FROM influence GROUP BY series, step, x
"""
