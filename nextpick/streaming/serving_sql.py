"""DuckDB reference queries for the final output of the non-training ``serving`` streams."""

from nextpick.plans.common_sql import (
    FACTORS,
    LATEST_FIRST,
    MOVIE_VECTORS,
    NEIGHBORS,
    VECTOR_COLUMNS,
    row_number_sql,
)

STREAM_BECAUSE_YOU_PLAYED = f"""
WITH {NEIGHBORS},
last_games AS (
    SELECT user_id, game FROM play_feed
    WHERE behavior = 'play' AND user_id IS NOT NULL AND game IS NOT NULL
    QUALIFY {row_number_sql("user_id", LATEST_FIRST)} = 1)
SELECT user_id, rank, last_games.game AS last_game, neighbor AS game, score
FROM last_games JOIN neighbors USING (game) WHERE rank <= 10"""

STREAM_SCORE_PURCHASES = f"""
WITH {FACTORS}
SELECT DISTINCT event_id, user_id, game, list_dot_product(u, g) AS prediction
FROM play_feed LEFT JOIN users USING (user_id) LEFT JOIN games USING (game)
WHERE behavior = 'purchase' AND user_id IS NOT NULL AND game IS NOT NULL"""

STREAM_EMBED_NEW_MOVIES = f"""
WITH {MOVIE_VECTORS}
SELECT DISTINCT ON (title, description) title, {VECTOR_COLUMNS} FROM embedded"""
