"""DuckDB reference queries for the maintenance jobs."""

from halfstar.plans import common_sql as sql

CURRENT_RATINGS_SQL = """
WITH candidates AS (
    SELECT *, 'history' AS source FROM ratings
    UNION ALL BY NAME
    SELECT *, 'feed' AS source FROM rating_feed
)
SELECT user_id, movie_id, rating, ts, source
FROM candidates
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY ts DESC NULLS LAST, source = 'feed' DESC, event_id DESC, rating DESC) = 1
"""

REVISED_CATALOG_SQL = f"""
WITH revised AS (
    SELECT movie_id, title, genres FROM movie_updates
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY updated_at DESC, update_id DESC) = 1
),
catalog AS (
    SELECT *, {sql.RELEASE_YEAR} AS year_released
    FROM (FROM revised UNION ALL FROM movies ANTI JOIN revised USING (movie_id))
)
SELECT c.*,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN c.title IS DISTINCT FROM m.title OR c.genres IS DISTINCT FROM m.genres
            THEN 'updated' ELSE 'unchanged' END AS status
FROM catalog c LEFT JOIN movies m ON c.movie_id = m.movie_id
"""

CATALOG_VERSIONS_SQL = f"""
WITH states AS (
    FROM movies
    UNION ALL BY NAME
    SELECT movie_id, title, genres, updated_at AS valid_from FROM movie_updates
    QUALIFY row_number() OVER (PARTITION BY movie_id, updated_at ORDER BY update_id DESC) = 1
),
changes AS (
    FROM states WINDOW movie AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER movie = 1
         OR title IS DISTINCT FROM lag(title) OVER movie
         OR genres IS DISTINCT FROM lag(genres) OVER movie
),
versions AS (
    SELECT movie_id, (row_number() OVER movie)::INTEGER AS version, title, genres, valid_from,
           lead(valid_from) OVER movie AS valid_to
    FROM changes WINDOW movie AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
)
SELECT v.*, count(event_id) AS n, avg(rating) AS mean_rating
FROM versions v
LEFT JOIN (SELECT *, make_timestamp(ts * 1000000) AS made_at FROM {sql.DISTINCT_EVENTS}) e
       ON e.movie_id = v.movie_id
      AND made_at >= coalesce(valid_from, '-infinity') AND made_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
"""

REFRESHED_EFFECTS_SQL = f"""
WITH {sql.dataset_ctes(f"(FROM ratings UNION ALL BY NAME FROM {sql.DISTINCT_EVENTS})")},
{sql.fit("movie user", 5.25)}
SELECT term, coalesce(movie_id, user_id) AS id, n, effect FROM {sql.effect_rows("movie user")}
"""


def _model_evaluation_query(
    model_name: str, train_table: str, movies_table: str
) -> str:
    return f"""(
    WITH {sql.dataset_ctes(train_table, movies_table)}, {sql.fit(sql.FINAL_TERMS, 4.9)},
    test AS (
        {sql.with_model_keys(sql.DISTINCT_EVENTS, movies_table)}
        WHERE rating IS NOT NULL AND received_at >= '2024-03-01'
    )
    SELECT '{model_name}' AS model, (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
           {sql.rmse("fallback")} AS rmse
    FROM {sql.predict("test", sql.FINAL_TERMS)})"""


_RATINGS_AT_CUTOFF = f"""(
    FROM ratings UNION ALL BY NAME FROM {sql.DISTINCT_EVENTS} WHERE received_at < '2024-03-01')"""
_CATALOG_AT_CUTOFF = """(
    SELECT movie_id, title, genres
    FROM (FROM movies UNION ALL BY NAME FROM movie_updates WHERE updated_at < '2024-03-01')
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1)"""

PROMOTION_SQL = f"""
WITH incumbent AS {_model_evaluation_query("incumbent", "ratings", "movies")},
candidate AS {_model_evaluation_query("candidate", _RATINGS_AT_CUTOFF, _CATALOG_AT_CUTOFF)},
decision AS (SELECT coalesce(i.rmse - c.rmse > 1e-6, false) AS won FROM incumbent i, candidate c)
SELECT trials.*, (model = 'candidate') = won AS serving
FROM (FROM incumbent UNION ALL FROM candidate) trials, decision
"""
