"""DuckDB reference queries for the model fitting jobs."""

from halfstar.plans import common_sql as sql

MOVIE_EFFECTS_SQL = f"""
WITH {sql.dataset_ctes()}
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, sum(rating - mu) / (n + 2.5) AS effect
FROM train, overall
GROUP BY movie_id
"""

MOVIE_USER_YEAR_EFFECTS_SQL = f"""
WITH {sql.dataset_ctes()}, {sql.fit("movie user year", 5)}
SELECT term, movie_id, user_id, year_released, n, effect FROM {sql.effect_rows("movie user year")}
"""

SINGLE_GENRE_EFFECTS_SQL = f"""
WITH {sql.dataset_ctes()}, {sql.fit("movie user", 5.25)},
tags AS (SELECT movie_id, unnest({sql.GENRE_TAGS}) AS genre FROM movies),
effects AS (
    SELECT genre, count(*) AS n, sum(rating - prediction) / (n + 5.25) AS effect
    FROM {sql.predict("train", "movie user")} JOIN tags USING (movie_id)
    GROUP BY genre
),
extras AS (SELECT movie_id, avg(effect) AS extra FROM tags JOIN effects USING (genre) GROUP BY ALL),
score AS (
    SELECT {sql.rmse("prediction + coalesce(extra, 0)")} AS rmse
    FROM {sql.predict("validation", "movie user")} LEFT JOIN extras USING (movie_id)
)
SELECT * FROM effects, score
"""

FINAL_MODEL_SQL = f"""
WITH {sql.dataset_ctes()}, {sql.fit(sql.FINAL_TERMS, sql.FINE_GRID)},
best AS (SELECT penalty FROM ({sql.error_curve(sql.FINAL_TERMS)}) ORDER BY rmse, penalty LIMIT 1)
SELECT term, movie_id, user_id, genres, year_released, n, effect, penalty
FROM {sql.effect_rows(sql.FINAL_TERMS)} JOIN best USING (penalty)
UNION ALL BY NAME
SELECT 'mean' AS term, (SELECT count(*) FROM train) AS n, mu AS effect, penalty FROM overall, best
"""
