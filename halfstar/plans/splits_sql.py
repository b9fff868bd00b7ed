"""DuckDB reference queries for the train/validation split jobs."""

from halfstar.plans.common_sql import IS_WARM_START

WARM_START_SPLIT_SQL = f"""
SELECT *, 'train' AS split, false AS moved FROM ratings
UNION ALL
SELECT *, 'validation', false FROM holdout_ratings WHERE {IS_WARM_START}
UNION ALL
SELECT *, 'train', true FROM holdout_ratings WHERE NOT ({IS_WARM_START})
"""

KNOWN_ROWS_SQL = f"SELECT * FROM holdout_ratings WHERE {IS_WARM_START}"

COLD_ROWS_SQL = f"""
SELECT *,
       CASE WHEN movie_id IN (SELECT movie_id FROM ratings) THEN 'user'
            WHEN user_id IN (SELECT user_id FROM ratings) THEN 'movie'
            ELSE 'both' END AS reason
FROM holdout_ratings LEFT JOIN movies USING (movie_id)
WHERE NOT ({IS_WARM_START})
"""

SPLIT_AUDIT_SQL = """
WITH everything AS (
    SELECT rating, false AS held FROM ratings
    UNION ALL BY NAME
    SELECT rating, true AS held,
           user_id NOT IN (SELECT user_id FROM ratings) AS unseen_user,
           movie_id NOT IN (SELECT movie_id FROM ratings) AS unseen_movie,
           EXISTS (FROM ratings r WHERE r.user_id = h.user_id AND r.movie_id = h.movie_id) AS leaked
    FROM holdout_ratings h
)
SELECT rating,
       count(*) FILTER (NOT held) AS n_train,
       count(*) FILTER (held) AS n_holdout,
       n_holdout / count(*) AS holdout_share,
       count(*) FILTER (unseen_user) AS n_unseen_user,
       count(*) FILTER (unseen_movie) AS n_unseen_movie,
       count(*) FILTER (leaked) AS n_leaked_pair
FROM everything
GROUP BY rating
"""
