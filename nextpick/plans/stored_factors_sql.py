"""DuckDB SQL equivalents of the ``stored_factors`` jobs."""

from nextpick.plans.common_sql import FACTORS, LOG, RATINGS_OVER_PLAYS, row_number_sql
from nextpick.plans.play_stats_sql import favorites_cte

_PREDICTED = f"""{LOG}, {RATINGS_OVER_PLAYS}, {FACTORS},
predicted AS (
    SELECT ratings.*, list_dot_product(u, g) AS prediction
    FROM ratings JOIN users USING (user_id) JOIN games USING (game))"""

PREDICT_PLAYS_STORED_FACTORS = f"WITH {_PREDICTED} SELECT * FROM predicted"

STORED_MODEL_RMSE = f"WITH {_PREDICTED}\n" + "\nUNION ALL ".join(
    f"""SELECT '{label}' AS label, count(*) AS n_scored,
    (SELECT count(*) FROM ratings) - count(*) AS n_dropped,
    sqrt(avg((prediction - {label}) ** 2)) AS rmse FROM predicted"""
    for label in ("rating", "hours")
)

_BEST_FIRST = "round(prediction, 6) DESC, rating DESC, game, favorite, second_favorite"

BEST_PREDICTED_WITH_FAVORITES = f"""
WITH {_PREDICTED}, {favorites_cte("ratings")}
SELECT user_id, {row_number_sql("user_id", _BEST_FIRST)} AS rank, game, rating, prediction,
       favorite, max_hours, second_favorite, second_hours
FROM predicted JOIN firsts USING (user_id) JOIN seconds USING (user_id) QUALIFY rank <= 5"""

TOP_GAMES_STORED_FACTORS = f"""
WITH {FACTORS}
SELECT user_id, {row_number_sql("user_id", "round(score, 6) DESC, game")} AS rank, game, score
FROM (SELECT user_id, game, list_dot_product(u, g) AS score FROM users, games) QUALIFY rank <= 15"""

RECOMMEND_GAMES_STORED_FACTORS = f"""
SELECT * FROM ({TOP_GAMES_STORED_FACTORS})
ANTI JOIN (FROM play_log WHERE behavior = 'play') USING (user_id, game)"""

SIMILAR_GAMES_BY_FACTORS = f"""
WITH {FACTORS},
nonzero AS (FROM games WHERE list_dot_product(g, g) > 0)
SELECT game, {row_number_sql("game", "round(score, 6) DESC, neighbor")} AS rank, neighbor, score
FROM (SELECT x.game, y.game AS neighbor, list_cosine_similarity(x.g, y.g) AS score
      FROM nonzero x JOIN nonzero y ON x.game <> y.game)
QUALIFY rank <= 10"""

INDEX_VECTOR_DIMENSIONS = f"""
WITH {FACTORS},
entries AS (SELECT user_id, generate_subscripts(u, 1) AS dim, unnest(u) + 0 AS value FROM users),
dims AS (SELECT dim, count(DISTINCT value) <= 4 AS categorical FROM entries GROUP BY dim)
SELECT user_id, CAST(dim AS INTEGER) AS dim, categorical,
       if(categorical, dense_rank() OVER (PARTITION BY dim ORDER BY value <> 0, value) - 1, value)
           AS indexed
FROM entries JOIN dims USING (dim)"""
