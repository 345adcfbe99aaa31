"""DuckDB SQL equivalents of the same-named jobs in ``queries``, for those expressible in SQL."""

import string


def _words_sql(pattern: str) -> str:
    lowered = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"regexp_extract_all(coalesce({lowered}, ''), '{pattern}') AS words"


_BETWEEN_SPACES = _words_sql(r"[^\x20\x09-\x0D]+")
_LETTERS_AND_DIGITS = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]
    )) AS shingle
    FROM (SELECT doc_id, {_BETWEEN_SPACES} FROM documents) WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
         JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_LETTERS_AND_DIGITS} FROM documents),
windows AS (
    SELECT item_id::TEXT AS item, least(len(words), 10) AS width, unnest(
        [array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))]
    ) AS passage
    FROM (SELECT item_id, {_LETTERS_AND_DIGITS} FROM benchmark) WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest(
        [array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]
    ) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""
