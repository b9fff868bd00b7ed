"""DuckDB reference queries for the tuning jobs."""

from halfstar.plans import common_sql as sql


def _error_curve(terms: str, grid: float | str = sql.COARSE_GRID) -> str:
    return f"WITH {sql.dataset_ctes()}, {sql.fit(terms, grid)} {sql.error_curve(terms)}"


MOVIE_CURVE_SQL = _error_curve("movie")

MOVIE_USER_CURVE_SQL = _error_curve("movie user")

MOVIE_USER_YEAR_CURVE_SQL = _error_curve("movie user year")

MOVIE_USER_MONTH_CURVE_SQL = _error_curve("movie user month")

FINAL_CURVE_SQL = _error_curve(sql.FINAL_TERMS, sql.FINE_GRID)

BEST_PENALTY_SQL = f"""
SELECT penalty, round_even(c.rmse, 5) AS rmse,
       printf('The lowest validation RMSE is %.5f at a penalty of ', c.rmse) || penalty AS summary
FROM ({MOVIE_USER_CURVE_SQL}) c
WHERE n > 0
ORDER BY c.rmse, penalty
LIMIT 1
"""

ALL_CURVES_SQL = f"""
SELECT 'mean' AS model, * FROM ({_error_curve("", 0)})
UNION ALL SELECT 'movie', * FROM ({MOVIE_CURVE_SQL})
UNION ALL SELECT 'movie_user', * FROM ({MOVIE_USER_CURVE_SQL})
UNION ALL SELECT 'movie_user_year', * FROM ({MOVIE_USER_YEAR_CURVE_SQL})
UNION ALL SELECT 'movie_user_genres_year', * FROM ({FINAL_CURVE_SQL})
"""

LEADERBOARD_SQL = f"""
SELECT model, CASE WHEN n > 0 THEN c.penalty END AS penalty, round_even(c.rmse, 5) AS rmse,
       c.rmse < 0.8649 AS meets_target
FROM ({ALL_CURVES_SQL}) c
QUALIFY row_number() OVER (PARTITION BY model ORDER BY c.rmse, c.penalty) = 1
"""

_FOLDS = " UNION ALL ".join(f"""(
    WITH {sql.dataset_ctes(f"(FROM ratings WHERE coalesce(ts % 5, 0) <> {fold})")},
    {sql.fit("movie user", sql.COARSE_GRID)}
    SELECT penalty, rating, prediction
    FROM {sql.predict(f"(FROM ratings WHERE coalesce(ts % 5, 0) = {fold})", "movie user")}
    )""" for fold in range(5))

CROSS_VALIDATION_SQL = f"""
SELECT penalty, {sql.rmse()} AS rmse, count(rating - prediction) AS n,
       n > 0 AND row_number() OVER (ORDER BY rmse, penalty) = 1 AS best
FROM ({sql.COARSE_GRID}) LEFT JOIN ({_FOLDS}) USING (penalty)
GROUP BY penalty
"""

PENALTY_SURFACE_SQL = f"""
WITH {sql.dataset_ctes()},
{sql.fit("movie", "SELECT range * 1.5::DOUBLE AS penalty FROM range(11)")},
user_grid AS (SELECT penalty AS user_penalty FROM fit_grid),
users AS (
    SELECT penalty, user_penalty, user_id, sum(rest) / (count(*) + user_penalty) AS user_effect
    FROM fit_1, user_grid
    GROUP BY penalty, user_penalty, user_id
),
scored AS (FROM {sql.predict("validation", "movie")} JOIN users USING (penalty, user_id))
SELECT penalty AS movie_penalty, user_penalty, {sql.rmse("prediction + user_effect")} AS rmse
FROM (FROM fit_grid, user_grid) LEFT JOIN scored USING (penalty, user_penalty)
GROUP BY penalty, user_penalty
"""

TASTE_CURVE_SQL = f"""
WITH {sql.dataset_ctes()}, {sql.fit("movie user", 5.25)},
taste_grid AS (SELECT range::DOUBLE AS shrink FROM range(5, 55, 5)),
tags AS (SELECT movie_id, unnest({sql.GENRE_TAGS}) AS genre FROM movies),
tastes AS (
    SELECT shrink, user_id, genre, sum(rating - prediction) / (count(*) + shrink) AS taste
    FROM {sql.predict("train", "movie user")} JOIN tags USING (movie_id), taste_grid
    GROUP BY shrink, user_id, genre
),
extras AS (
    SELECT shrink, user_id, movie_id, avg(coalesce(taste, 0)) AS extra
    FROM (SELECT DISTINCT user_id, movie_id, shrink FROM validation, taste_grid)
    LEFT JOIN tags USING (movie_id)
    LEFT JOIN tastes USING (shrink, user_id, genre)
    GROUP BY shrink, user_id, movie_id
),
scored AS (FROM {sql.predict("validation", "movie user")} JOIN extras USING (user_id, movie_id))
SELECT shrink AS penalty, {sql.rmse("prediction + extra")} AS rmse
FROM taste_grid LEFT JOIN scored USING (shrink)
GROUP BY shrink
"""
