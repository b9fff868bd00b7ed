"""Pieces of DuckDB SQL that the ``*_sql`` modules share.

The SQL states each result in the most direct way, with no regard for speed, and shares no code or
constants with the jobs. That makes it an independent check on them.
"""

RELEASE_YEAR = r"try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER)"
GENRE_TAGS = (
    "list_distinct(list_filter(string_split(genres, '|'), lambda piece: piece <> ''))"
)
RAW_GENRES = "coalesce(string_split(genres, '|'), [NULL])"

RATED_AT = "make_timestamp(ts * 1000000)"
RATING_DATE = f"CAST({RATED_AT} AS DATE)"
RATING_YEAR = f"CAST(year({RATED_AT}) AS INTEGER)"
_MONTH_START = f"date_trunc('month', {RATED_AT})"
_MONTH_END = f"({_MONTH_START} + INTERVAL 1 MONTH)"
NEAREST_MONTH = f"""CAST(
    CASE WHEN ts - epoch({_MONTH_START}) < epoch({_MONTH_END}) - ts
         THEN {_MONTH_START} ELSE {_MONTH_END} END AS DATE)"""

RATINGS_WITH_MOVIES = "ratings LEFT JOIN movies USING (movie_id)"
IS_WARM_START = "user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings)"
DISTINCT_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"

COARSE_GRID = "SELECT range * 0.25::DOUBLE AS penalty FROM range(61)"
FINE_GRID = "SELECT range / 10::DOUBLE AS penalty FROM range(40, 56)"

FINAL_TERMS = "movie user genres year"

_KEY_BY_TERM = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "year_released",
    "month": "rated_month",
}


def with_model_keys(table: str, catalog: str = "movies") -> str:
    """A table of ratings with every column that a model can use as a key."""
    return f"""SELECT *, {RELEASE_YEAR} AS year_released, {NEAREST_MONTH} AS rated_month
        FROM {table} LEFT JOIN {catalog} USING (movie_id)"""


def dataset_ctes(training: str = "ratings", catalog: str = "movies") -> str:
    """The common table expressions ``train``, ``holdout``, ``validation`` and ``overall``."""
    return f"""
    train AS ({with_model_keys(training, catalog)} WHERE rating IS NOT NULL),
    holdout AS ({with_model_keys("holdout_ratings")}),
    validation AS (
        SELECT * FROM holdout
        WHERE rating IS NOT NULL
          AND user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)
    ),
    overall AS (SELECT avg(rating) AS mu FROM train)"""


def fit(terms: str, penalties: float | str, model: str = "fit") -> str:
    """Common table expressions ``<model>_<term>`` with each group's ``n`` and ``effect``.

    ``penalties`` is one number or a query with a column ``penalty``; each gives a separate fit.
    """
    grid = (
        penalties
        if isinstance(penalties, str)
        else f"SELECT {penalties}::DOUBLE AS penalty"
    )
    steps = [
        f"{model}_grid AS ({grid})",
        f"{model}_0 AS (SELECT *, rating - mu AS rest FROM train, overall, {model}_grid)",
    ]
    for i, term in enumerate(terms.split(), 1):
        group = f"penalty, {_KEY_BY_TERM[term]}"
        steps.append(f"""
    {model}_{term} AS (
        SELECT {group}, count(*) AS n, sum(rest) / (count(*) + penalty) AS effect
        FROM {model}_{i - 1} GROUP BY {group}
    ),
    {model}_{i} AS (
        SELECT r.* REPLACE (rest - effect AS rest) FROM {model}_{i - 1} r {_join_effect(model, term)}
    )""")
    return ",\n".join(steps)


def predict(rows: str, terms: str, model: str = "fit") -> str:
    """A subquery: ``rows`` at each penalty, with effects, ``prediction`` and ``fallback``."""
    names = terms.split()
    effects = [f"{model}_{term}.effect" for term in names]
    return f"""(
        SELECT r.*,
               {"".join(f"{effect} AS {term}_effect, " for term, effect in zip(names, effects))}
               {" + ".join(["mu", *effects])} AS prediction,
               {" + ".join(["mu", *(f"coalesce({effect}, 0)" for effect in effects)])} AS fallback
        FROM (SELECT * FROM {rows}, overall, {model}_grid) r
        {" ".join(_join_effect(model, term) for term in names)}
    )"""


def rmse(prediction: str = "prediction") -> str:
    """The root mean squared error of a column, as an aggregate."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)))"


def error_curve(terms: str, model: str = "fit") -> str:
    """A query for a fitted model's validation ``rmse`` and ``n`` at each ``penalty``."""
    return f"""SELECT penalty, {rmse("fallback")} AS rmse, count(rating) AS n
        FROM {model}_grid LEFT JOIN {predict("validation", terms, model)} USING (penalty)
        GROUP BY penalty"""


def effect_rows(terms: str) -> str:
    """A subquery with the effects of all terms, each under its own key column."""
    parts = (f"SELECT '{term}' AS term, * FROM fit_{term}" for term in terms.split())
    return f"({' UNION ALL BY NAME '.join(parts)})"


def _join_effect(model: str, term: str) -> str:
    table, key = f"{model}_{term}", _KEY_BY_TERM[term]
    return f"""LEFT JOIN {table}
        ON r.penalty = {table}.penalty AND r.{key} IS NOT DISTINCT FROM {table}.{key}"""
