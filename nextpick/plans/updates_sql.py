"""DuckDB SQL equivalents of the ``updates`` jobs, each computed as a full rebuild."""

from nextpick.plans.common_sql import (
    FEED,
    LATEST_FIRST,
    RECOMMENDATIONS_FROM_LOG,
    LOG,
    PAIRS,
    RATINGS_OVER_ALL,
    row_number_sql,
)

_IS_VALID_ROW = "user_id IS NOT NULL AND game IS NOT NULL AND behavior IS NOT NULL AND hours IS NOT NULL"

MERGE_FEED_INTO_LOG = f"""
WITH {LOG}, {FEED},
logged AS (FROM log WHERE {_IS_VALID_ROW}),
winners AS (
    SELECT user_id, game, behavior, hours FROM feed WHERE {_IS_VALID_ROW}
    QUALIFY {row_number_sql("user_id, game, behavior", LATEST_FIRST)} = 1)
SELECT *, 'kept' AS outcome FROM logged ANTI JOIN winners USING (user_id, game, behavior)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN logged USING (user_id, game, behavior)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN logged USING (user_id, game, behavior)"""

EXTEND_GAME_DICTIONARY = """
SELECT game, CAST(row_number() OVER (ORDER BY is_new, n DESC, game) - 1 AS INTEGER) AS game_id,
       is_new
FROM (SELECT game, false AS is_new, count(*) AS n FROM play_log GROUP BY game
      UNION ALL
      SELECT game, true, count(DISTINCT event_id) FROM play_feed ANTI JOIN play_log USING (game)
      GROUP BY game)
WHERE game IS NOT NULL"""

REFRESH_GAME_SIMILARITY = f"""
WITH merged AS ({MERGE_FEED_INTO_LOG}), log AS (FROM merged), {RATINGS_OVER_ALL}, {PAIRS}
SELECT game AS game_a, neighbor AS game_b, score, support FROM neighbors WHERE game < neighbor"""

REFRESH_GAME_RECOMMENDATIONS = f"""
WITH merged AS ({MERGE_FEED_INTO_LOG}),
usable AS (WITH {LOG} FROM log WHERE {_IS_VALID_ROW}),
old AS (
    WITH log AS (FROM usable), {RECOMMENDATIONS_FROM_LOG}
    SELECT user_id, game, rank AS old_rank FROM recommended),
new AS (
    WITH log AS (FROM merged), {RECOMMENDATIONS_FROM_LOG}
    SELECT user_id, game, rank AS new_rank FROM recommended)
SELECT user_id, game,
       if(old_rank IS NULL, 'added', if(new_rank IS NULL, 'dropped', 'moved')) AS change,
       old_rank, new_rank
FROM old FULL JOIN new USING (user_id, game) WHERE old_rank IS DISTINCT FROM new_rank"""
