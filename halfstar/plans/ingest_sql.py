"""DuckDB reference queries for the text ingestion jobs."""

_INTEGER_PATTERN = "'^ *([0-9]{1,18}) *$'"
_DECIMAL_PATTERN = r"'^ *([0-9]{1,18}(\.[0-9]+)?) *$'"

PARSED_RATINGS_SQL = f"""
WITH cut AS (
    SELECT line_id,
           CASE WHEN len(string_split(line, '::')) = 4 THEN string_split(line, '::') END AS fields
    FROM rating_lines
)
SELECT line_id,
       try_cast(regexp_extract(fields[1], {_INTEGER_PATTERN}, 1) AS BIGINT) AS user_id,
       try_cast(regexp_extract(fields[2], {_INTEGER_PATTERN}, 1) AS BIGINT) AS movie_id,
       try_cast(regexp_extract(fields[3], {_DECIMAL_PATTERN}, 1) AS DOUBLE) AS rating,
       try_cast(regexp_extract(fields[4], {_INTEGER_PATTERN}, 1) AS BIGINT) AS ts,
       user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
           AS well_formed
FROM cut
"""

PARSED_MOVIES_SQL = f"""
WITH cut AS (SELECT line_id, string_split(line, '::') AS pieces FROM movie_lines)
SELECT line_id,
       try_cast(regexp_extract(pieces[1], {_INTEGER_PATTERN}, 1) AS BIGINT) AS movie_id,
       coalesce(pieces[2], '') AS title,
       coalesce(array_to_string(pieces[3:], '::'), '') AS genres
FROM cut
"""

TAB_SEPARATED_SQL = """
SELECT line_id, file_name, replace(line, '::', chr(9)) AS line,
       len(string_split(replace(line, '::', chr(9)), chr(9)))::INTEGER AS n_fields
FROM rating_lines
"""

INGESTED_RATINGS_SQL = f"""
WITH catalog AS (
    SELECT movie_id, title, genres FROM ({PARSED_MOVIES_SQL})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
)
SELECT line_id, user_id, movie_id, rating, ts, title, genres
FROM ({PARSED_RATINGS_SQL}) LEFT JOIN catalog USING (movie_id)
WHERE well_formed
"""
