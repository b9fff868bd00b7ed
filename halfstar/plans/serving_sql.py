"""DuckDB reference queries for the serving jobs."""

from halfstar.plans import common_sql as sql

REQUEST_SCORES_SQL = f"""
WITH {sql.dataset_ctes()}, {sql.fit(sql.FINAL_TERMS, 4.9)},
requests AS (
    SELECT *, {sql.RELEASE_YEAR} AS year_released FROM score_requests LEFT JOIN movies USING (movie_id)
)
SELECT request_id, user_id, movie_id, prediction, fallback AS fallback_prediction
FROM {sql.predict("requests", sql.FINAL_TERMS)}
"""

BEST_MOVIES_SQL = f"""
WITH {sql.dataset_ctes()}, {sql.fit("movie", 2.5)},
tagged AS (
    SELECT unnest({sql.GENRE_TAGS}) AS genre, movie_id, title, n, mu + effect AS score
    FROM fit_movie JOIN movies USING (movie_id), overall
)
SELECT *, (rank() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC))::INTEGER AS place
FROM tagged
QUALIFY place <= 10
"""

RECOMMENDATIONS_SQL = f"""
WITH {sql.dataset_ctes()}, {sql.fit("movie user", 5.25)},
candidates AS (
    SELECT user_id, movie_id FROM fit_user, fit_movie EXCEPT SELECT user_id, movie_id FROM train
)
SELECT user_id,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY round(movie_effect, 9) DESC, movie_id))::INTEGER AS place,
       movie_id, prediction
FROM {sql.predict("candidates", "movie user")}
QUALIFY place <= 10
"""

LIST_QUALITY_SQL = f"""
WITH {sql.dataset_ctes()}, {sql.fit("movie", 5.25)},
methods AS (SELECT unnest(['popular', 'model']) AS method),
liked AS (
    SELECT user_id, movie_id FROM validation WHERE rating >= 4
    EXCEPT SELECT user_id, movie_id FROM train
),
users AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id),
lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY method, user_id
        ORDER BY if(method = 'model', round(effect, 9), n) DESC, movie_id) AS place
    FROM (FROM methods, users, fit_movie) ANTI JOIN train USING (user_id, movie_id)
    QUALIFY place <= 10
),
judged AS (
    SELECT method, user_id, n_liked, count(hit) AS hits,
           coalesce(sum(hit / log2(place + 1)), 0) AS gain,
           list_sum([1 / log2(i + 2) FOR i IN range(least(n_liked, 10))]) AS ideal
    FROM lists LEFT JOIN (SELECT *, 1 AS hit FROM liked) USING (user_id, movie_id)
    GROUP BY method, user_id, n_liked
)
SELECT method, count(user_id) AS n_users,
       (SELECT count(DISTINCT movie_id) FROM lists WHERE lists.method = methods.method) AS n_movies,
       avg(hits / 10) AS precision, avg(hits / n_liked) AS recall, avg(gain / ideal) AS ndcg
FROM methods LEFT JOIN judged USING (method) GROUP BY methods.method
"""
