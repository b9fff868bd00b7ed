"""The results of `halfstar.llm.jobs` in plain DuckDB SQL, for tables with unique ids."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL_TEMPLATE.format("text")} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS n
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place FROM windows WHERE n = 35 QUALIFY count(*) OVER (PARTITION BY passage) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

EXACT_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(normalized) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY normalized)
"""

# A space serves as both the start-of-text and end-of-text token, since no word can contain one.
TRIGRAM_SCORES_SQL = f"""
WITH RECURSIVE checksums(doc_id, digits, step, crc) AS (
    SELECT doc_id, doc_id::VARCHAR, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, digits, step + 1,
           xor(crc >> 1, 3988292384 * (xor(crc, ascii(digits[step // 8 + 1]) >> step % 8) & 1))
    FROM checksums WHERE step < 8 * len(digits)
),
texts AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out,
           list_append({_WORDS_SQL_TEMPLATE.format(_LOWER_CASE_SQL)}, ' ') AS tokens
    FROM documents JOIN checksums USING (doc_id) WHERE step = 8 * len(digits)
),
places AS (
    SELECT doc_id, held_out, unnest(tokens) AS w, unnest(range(len(tokens))) AS place FROM texts
),
events AS (
    SELECT *, lag(w, 1, ' ') OVER text AS v,
           lag(w, 2, CASE place WHEN 0 THEN '' ELSE ' ' END) OVER text AS u
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
ones AS (SELECT w, count(*) AS c FROM events WHERE NOT held_out GROUP BY ALL),
twos AS (SELECT v, w, count(*) AS c FROM events WHERE NOT held_out GROUP BY ALL),
threes AS (SELECT u, v, w, count(*) AS c FROM events WHERE NOT held_out AND place > 0 GROUP BY ALL),
chances AS (
    SELECT e.doc_id, e.held_out, a.c IS NOT NULL AS known,
           (coalesce(a.c, 0) + 1) / whole AS p1,
           5 * pow(coalesce(ha.c, 1), 0.8) AS m1,
           (coalesce(b.c, 0) + m1 * p1) / (coalesce(ha.c, 0) + m1) AS p2,
           5 * pow(coalesce(hb.c, 1), 0.8) AS m2,
           (coalesce(t.c, 0) + m2 * p2) / (coalesce(hb.c, 0) + m2) AS p3
    FROM (SELECT *, (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM ones) AS whole FROM events) e
    LEFT JOIN ones a ON a.w = e.w
    LEFT JOIN ones ha ON ha.w = e.v
    LEFT JOIN twos b ON b.v = e.v AND b.w = e.w
    LEFT JOIN twos hb ON hb.v = e.u AND hb.w = e.v
    LEFT JOIN threes t ON t.u = e.u AND t.v = e.v AND t.w = e.w
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (known) AS n_known,
       (SELECT count(*) FROM events WHERE NOT held_out) AS train_tokens,
       sum(log10(p1)) AS base_score, sum(log10(p3)) AS score
FROM chances GROUP BY doc_id, held_out
"""

NEAR_DEDUP_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL_TEMPLATE.format(_LOWER_CASE_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(words[:-2]) AS a, unnest(words[2:]) AS b FROM texts
    UNION ALL
    SELECT doc_id, words[1], '' FROM texts WHERE len(words) = 1
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS one, y.doc_id AS other, count(*) AS n
    FROM shingles x JOIN shingles y USING (a, b) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
),
components AS (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM components LEFT JOIN sizes USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           max(page_id) OVER (PARTITION BY payload) AS last_id,
           payload_bytes >= 1000 AND page_id < last_id AS revisit
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(revisit, 'revisit', 'response') AS record_type, if(revisit, last_id, NULL) AS refers_to
FROM payloads
"""
