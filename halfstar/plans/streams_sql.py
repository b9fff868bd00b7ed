"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from halfstar.plans import common_sql as sql

_COMPLETE_EVENTS = f"({sql.with_model_keys(sql.DISTINCT_EVENTS)} WHERE rating IS NOT NULL AND ts IS NOT NULL)"

INGESTED_EVENTS_SQL = f"SELECT * EXCLUDE (received_at) FROM {_COMPLETE_EVENTS}"

DAILY_GENRE_RATINGS_SQL = f"""
WITH tags AS (SELECT movie_id, unnest({sql.GENRE_TAGS}) AS genre FROM movies)
SELECT {sql.RATING_DATE} AS rating_day, genre, count(*) AS n, avg(rating) AS mean_rating
FROM {_COMPLETE_EVENTS} LEFT JOIN tags USING (movie_id)
GROUP BY rating_day, genre
"""

TRENDING_TITLES_SQL = f"""
SELECT {sql.RATING_DATE} - range::INTEGER AS window_start, title, count(*) AS n,
       (rank() OVER (PARTITION BY window_start ORDER BY n DESC))::INTEGER AS place
FROM {sql.DISTINCT_EVENTS} LEFT JOIN movies USING (movie_id), range(7)
WHERE ts IS NOT NULL
GROUP BY window_start, title
QUALIFY place <= 10
"""

SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
    FROM {sql.DISTINCT_EVENTS} WHERE ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
    FROM pauses
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n, avg(rating) AS mean_rating
FROM numbered
GROUP BY user_id, sitting
"""

CURRENT_MOVIE_EFFECTS_SQL = f"""
WITH {sql.dataset_ctes(f"(FROM ratings UNION ALL BY NAME FROM {sql.DISTINCT_EVENTS})")},
{sql.fit("movie", 2.5)}
SELECT movie_id, n, mu, effect FROM fit_movie, overall
"""

DAILY_ERRORS_SQL = f"""
WITH {sql.dataset_ctes()}, {sql.fit(sql.FINAL_TERMS, 4.9)}
SELECT {sql.RATING_DATE} AS rating_day, count(*) AS n, count(movie_effect + user_effect) AS n_scored,
       {sql.rmse()} AS rmse, rmse < 0.8649 AS meets_target
FROM {sql.predict(_COMPLETE_EVENTS, sql.FINAL_TERMS)}
GROUP BY rating_day
"""

REQUEST_OUTCOMES_SQL = f"""
WITH {sql.dataset_ctes()}, {sql.fit("movie user", 5.25)}
SELECT request_id, event_id, prediction, rating
FROM {sql.predict("score_requests", "movie user")} r
LEFT JOIN {_COMPLETE_EVENTS} e
  ON r.user_id = e.user_id AND r.movie_id = e.movie_id
 AND {sql.RATED_AT} BETWEEN requested_at AND requested_at + INTERVAL 86400 SECONDS
"""
