"""Naive DuckDB SQL reference implementations of some ``queries``. Not suitable for large data."""

_TEXTS_CTE = "texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DEDUP = rf"""
WITH {_TEXTS_CTE},
bodies AS (SELECT *, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS body FROM texts)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY body ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = keep_id AS kept,
       sha256(body) AS text_sha256
FROM bodies"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE {_TEXTS_CTE},
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM texts),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS i FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words QUALIFY i = 0 OR i + 4 <= n),
cells AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id, y.doc_id AS other FROM cells x JOIN cells y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS member FROM texts
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON member = links.doc_id)
SELECT doc_id, (SELECT count(*) FROM cells WHERE cells.doc_id = reached.doc_id) AS n_shingles,
       min(member) AS component_id
FROM reached GROUP BY doc_id"""
