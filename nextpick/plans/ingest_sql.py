"""DuckDB reference queries for the ``ingest`` jobs."""

from nextpick.plans.common_sql import IS_COMPLETE, LOG, finite_number
from nextpick.sources.files import CATALOG_COLUMNS

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]|\\+[^\\])*"'


def _lines_cte(kind: str, separator: str) -> str:
    """Build a CTE of non-blank ``kind`` lines with fields ``f``; ``sound`` flags valid quoting."""
    field_pattern = f'(?:{_QUOTED_FIELD_PATTERN}|[^"{separator}][^{separator}]*|)'
    return rf"""
lines AS (
    SELECT *, regexp_full_match(line_text, '{field_pattern}(?:{separator}{field_pattern})*') AS sound,
           list_transform(
               regexp_extract_all(line_text || '{separator}', '({field_pattern}){separator}', 1),
               lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '\"', '"'), x), '')) AS f
    FROM inbox_lines
    WHERE kind = '{kind}' AND NOT regexp_full_match(line_text, '[ \t\n\v\f\r]*'))"""


LOG_LINES = f"""{_lines_cte("log", ",")},
typed AS (
    SELECT line_id, file_name,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *')
                THEN try_cast(trim(f[1]) AS BIGINT) END AS user_id,
           f[2] AS game, f[3] AS behavior, {finite_number("f[4]")} AS hours,
           NOT sound OR len(f) <> 5 OR (f[1] IS NOT NULL AND user_id IS NULL)
               OR (f[4] IS NOT NULL AND hours IS NULL) AS malformed
    FROM lines)"""

INGEST_PLAY_LOG_FILES = f"WITH {LOG_LINES} SELECT * EXCLUDE (file_name) FROM typed"

_CATALOG_LINES = _lines_cte("catalog", "\t")

INGEST_CATALOG_FILES = f"""
WITH {_CATALOG_LINES}
SELECT line_id, {", ".join(f"f[{i}] AS {name}" for i, name in enumerate(CATALOG_COLUMNS, 1))},
       NOT sound OR len(f) <> 22 AS malformed
FROM lines WHERE line_no <> 1"""

INGEST_RATING_FILES = f"""
WITH {_lines_cte("ratings", ",")}
SELECT line_id, f[1] AS title, {finite_number("f[2]")} AS rating,
       NOT sound OR len(f) <> 2 OR (f[2] IS NOT NULL AND rating IS NULL) AS malformed
FROM lines"""

GAME_DICTIONARY = """
SELECT game, CAST(row_number() OVER (ORDER BY count(*) DESC, game) - 1 AS INTEGER) AS game_id,
       count(*) AS n_rows
FROM play_log WHERE game IS NOT NULL GROUP BY game"""

PREPARE_PLAY_TABLE = f"""
WITH {LOG}
SELECT user_id, game_id, game, hours FROM log JOIN ({GAME_DICTIONARY}) USING (game)
WHERE behavior = 'play'"""

CLEAN_MOVIE_CATALOG = f"SELECT DISTINCT * FROM movie_catalog WHERE {IS_COMPLETE}"

PLAY_LOG_QUALITY_REPORT = f"""
WITH typed AS (SELECT *, {finite_number("hours")} AS number FROM play_log),
problems(problem, n_rows) AS (
    SELECT 'no_user', count(*) FROM typed WHERE user_id IS NULL
    UNION ALL SELECT 'no_game', count(*) FROM typed WHERE game IS NULL
    UNION ALL SELECT 'no_hours', count(*) FROM typed WHERE hours IS NULL
    UNION ALL SELECT 'bad_hours', count(hours) FROM typed WHERE number IS NULL
    UNION ALL SELECT 'negative_hours', count(*) FROM typed WHERE number < 0
    UNION ALL SELECT 'other_behavior', count(*) FROM typed
              WHERE behavior IS NULL OR behavior NOT IN ('play', 'purchase')
    UNION ALL SELECT 'repeated_row', count(*)
              FROM (FROM typed EXCEPT ALL SELECT DISTINCT * FROM typed)
    UNION ALL SELECT 'repeated_play', count(*) - count(DISTINCT (user_id, game)) FROM typed
              WHERE behavior = 'play' AND user_id IS NOT NULL AND game IS NOT NULL)
SELECT *, (SELECT count(*) FROM play_log) AS total_rows FROM problems"""

_NULL_COUNT = " + ".join(f"CAST({name} IS NULL AS INTEGER)" for name in CATALOG_COLUMNS)

CATALOG_MISSING_FIELD_REPORT = f"""
WITH listed AS (SELECT DISTINCT *, {_NULL_COUNT} AS nulls FROM movie_catalog)
""" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_missing,
    count(*) FILTER (nulls = 1) AS n_only_missing FROM listed WHERE {name} IS NULL"""
    for name in CATALOG_COLUMNS
)

RATING_TITLE_MATCH_REPORT = f"""
WITH rated AS (
    SELECT title, count(*) AS n_ratings FROM personal_ratings WHERE title IS NOT NULL GROUP BY ALL),
listed AS (SELECT DISTINCT *, {IS_COMPLETE} AS complete FROM movie_catalog)
SELECT title, n_ratings, count(complete) AS n_catalog, count(*) FILTER (complete) AS n_movies,
       CASE WHEN n_catalog = 0 THEN 'unknown' WHEN n_movies = 0 THEN 'incomplete'
            WHEN n_movies = 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM rated LEFT JOIN listed USING (title) GROUP BY title, n_ratings"""
