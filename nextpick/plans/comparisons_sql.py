"""DuckDB reference queries for the ``comparisons`` jobs that require no training."""

from nextpick.plans.common_sql import ITEM_BASED

ITEM_BASED_HIT_RATE = f"""
WITH {ITEM_BASED},
started AS (
    SELECT user_id, game FROM play_feed ANTI JOIN ratings USING (user_id, game)
    WHERE behavior = 'play' AND game IS NOT NULL AND user_id IN (SELECT user_id FROM ratings)),
outcomes AS (SELECT user_id, rank FROM started LEFT JOIN recommended USING (user_id, game))
SELECT k, count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (rank <= k) AS n_hits,
       n_hits / nullif(n_users, 0) AS hit_rate
FROM (VALUES (1), (5), (10)) cutoffs(k) LEFT JOIN outcomes ON true GROUP BY k"""
