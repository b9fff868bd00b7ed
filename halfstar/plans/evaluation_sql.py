"""DuckDB reference queries for the evaluation jobs."""

from halfstar.plans import common_sql as sql

_MOVIE_USER_MODEL = f"{sql.dataset_ctes()}, {sql.fit('movie user', 5.25)}"
_FINAL_MODEL = f"{sql.dataset_ctes()}, {sql.fit(sql.FINAL_TERMS, 4.9)}"

MEAN_BASELINE_SQL = f"""
WITH {sql.dataset_ctes()}
SELECT (SELECT count(*) FROM train) AS n_train,
       (SELECT count(*) FROM validation) AS n_validation,
       mu,
       (SELECT {sql.rmse("mu")} FROM validation) AS rmse
FROM overall
"""

RMSE_BY_DATASET_SQL = f"WITH {_MOVIE_USER_MODEL}" + " UNION ALL ".join(f"""
SELECT '{dataset}' AS dataset, count(*) AS n, count(*) - count(prediction) AS n_missing,
       CASE WHEN n_missing = 0 THEN {sql.rmse()} END AS rmse
FROM {sql.predict(dataset, "movie user")}
WHERE rating IS NOT NULL
""" for dataset in ("train", "validation", "holdout"))

HOLDOUT_PREDICTIONS_SQL = f"""
WITH {_FINAL_MODEL}
SELECT user_id, movie_id, rating, ts, movie_effect, user_effect, genres_effect, year_effect,
       prediction, rating - prediction AS residual, pow(residual, 2) AS squared_error
FROM {sql.predict("holdout", sql.FINAL_TERMS)}
"""

ABLATION_SQL = " UNION ALL ".join(
    f"""(
WITH {sql.dataset_ctes()}, {sql.fit(terms, 4.9)}
SELECT '{terms.replace(" ", "_")}' AS model,
       (SELECT {sql.rmse()} FROM {sql.predict("train", terms)}) AS train_rmse,
       (SELECT {sql.rmse()} FROM {sql.predict("validation", terms)}) AS rmse
)"""
    for terms in (
        "movie user genres year",
        "user genres year",
        "movie genres year",
        "movie user year",
        "movie user genres",
        "user movie genres year",
        "movie user year genres",
    )
)

_PENALTY_BY_TERMS = {
    "": 0,
    "movie": 2.5,
    "movie user": 5.25,
    "movie user year": 5,
    sql.FINAL_TERMS: 4.9,
}

_SQUARED_ERRORS_PER_USER = " UNION ALL ".join(f"""(
WITH {sql.dataset_ctes()}, {sql.fit(terms, penalty)}
SELECT {step} AS step, '{terms.replace(" ", "_") or "mean"}' AS model, user_id, count(*) AS size,
       sum(pow(rating - prediction, 2)) AS squares
FROM {sql.predict("validation", terms)}
GROUP BY user_id
)""" for step, (terms, penalty) in enumerate(_PENALTY_BY_TERMS.items()))

STEPWISE_GAINS_SQL = f"""
WITH per_user AS ({_SQUARED_ERRORS_PER_USER}),
paired AS (
    SELECT b.model, a.model AS baseline, a.size, a.squares - b.squares AS saved,
           sum(saved) OVER step / sum(a.size) OVER step AS mean_saved
    FROM per_user a JOIN per_user b ON a.user_id = b.user_id AND a.step + 1 = b.step
    WINDOW step AS (PARTITION BY a.step)
)
SELECT model, baseline, sum(size)::BIGINT AS n, max(mean_saved) AS gain,
       stddev_samp(saved - size * mean_saved) * sqrt(count(*)) / n AS se
FROM paired
GROUP BY model, baseline
"""

BACKTEST_SQL = f"""
WITH dated AS (
    SELECT *, {sql.RATING_YEAR} AS rating_year FROM ratings
    WHERE rating IS NOT NULL AND ts IS NOT NULL
),
past AS (
    SELECT *, avg(rating) OVER (PARTITION BY test_year) AS mu
    FROM (SELECT DISTINCT rating_year AS test_year FROM dated) JOIN dated ON rating_year < test_year
),
sizes AS (SELECT test_year, count(*) AS n_train, max(mu) AS mu FROM past GROUP BY test_year),
by_movie AS (
    SELECT test_year, movie_id, sum(rating - mu) / (count(*) + 5.25) AS m FROM past GROUP BY ALL
),
by_user AS (
    SELECT test_year, user_id, sum(rating - mu - m) / (count(*) + 5.25) AS u
    FROM past JOIN by_movie USING (test_year, movie_id) GROUP BY ALL
)
SELECT test_year, n_train, count(*) AS n_test, count(*) - count(m + u) AS n_cold,
       {sql.rmse("mu + coalesce(m, 0) + coalesce(u, 0)")} AS rmse, {sql.rmse("mu")} AS mean_rmse
FROM sizes JOIN dated ON rating_year = test_year
LEFT JOIN by_movie USING (test_year, movie_id)
LEFT JOIN by_user USING (test_year, user_id)
GROUP BY test_year, n_train
"""

ERROR_BY_SUPPORT_SQL = f"""
WITH {sql.dataset_ctes()}, {sql.fit("movie user", "SELECT unnest([0, 5.25]::DOUBLE[]) AS penalty")},
scored AS (FROM {sql.predict("holdout", "movie user")} WHERE rating IS NOT NULL),
by_kind AS (
    SELECT 'user' AS kind, * FROM scored LEFT JOIN fit_user USING (penalty, user_id)
    UNION ALL
    SELECT 'movie', * FROM scored LEFT JOIN fit_movie USING (penalty, movie_id)
)
SELECT kind, coalesce(pow(10, floor(log10(n))), 0)::BIGINT AS support,
       count(*) FILTER (penalty = 0) AS n,
       sqrt(avg(pow(rating - fallback, 2)) FILTER (penalty = 0)) AS rmse_plain,
       sqrt(avg(pow(rating - fallback, 2)) FILTER (penalty > 0)) AS rmse_regularized
FROM by_kind
GROUP BY kind, support
"""

ERROR_BY_GENRE_SQL = f"""
WITH {_FINAL_MODEL},
tagged AS (SELECT *, unnest({sql.GENRE_TAGS}) AS genre FROM {sql.predict("validation", sql.FINAL_TERMS)})
SELECT genre, count(*) AS n, {sql.rmse()} AS rmse, avg(abs(rating - prediction)) AS mae
FROM tagged
GROUP BY genre
"""

CALIBRATION_SQL = f"""
WITH {_MOVIE_USER_MODEL}
SELECT floor(prediction * 2) / 2 AS band, count(*) AS n, avg(prediction) AS mean_prediction,
       avg(rating) AS mean_rating, {sql.rmse()} AS rmse,
       {sql.rmse("least(greatest(prediction, 0.5), 5)")} AS clipped_rmse
FROM {sql.predict("validation", "movie user")}
GROUP BY band
"""
