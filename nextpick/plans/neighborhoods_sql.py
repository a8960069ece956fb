"""DuckDB SQL equivalents of the ``neighborhoods`` jobs."""

from nextpick.plans.common_sql import (
    COSINE,
    MEETS_THRESHOLDS,
    ITEM_BASED,
    LIKED,
    LOG,
    NEIGHBORS,
    PLAYS,
    RATINGS_OVER_ALL,
    row_number_sql,
)

RECOMMEND_GAMES_ITEM_BASED = f"WITH {ITEM_BASED} SELECT * FROM recommended"

RECOMMEND_GAMES_FOR_TARGETS = f"""
WITH {ITEM_BASED}
SELECT * FROM (
    SELECT user_id, game, 'recommended' AS kind, score, rank FROM recommended
    UNION ALL SELECT user_id, game, 'liked', NULL, NULL FROM liked)
WHERE user_id IN (SELECT user_id FROM lookup_targets)"""

_SIMILAR_THEN_POPULAR = (
    "round(score, 6) DESC NULLS LAST, if(score IS NULL, n_plays, 0) DESC, game"
)

RECOMMEND_UNPLAYED_GAMES = f"""
WITH {ITEM_BASED}, {PLAYS},
offers AS (
    FROM (SELECT DISTINCT user_id FROM plays),
         (SELECT game, count(*) AS n_plays FROM plays GROUP BY game)),
scores AS (SELECT user_id, game, max(score) AS score FROM reasons GROUP BY ALL)
SELECT user_id, {row_number_sql("user_id", _SIMILAR_THEN_POPULAR)} AS rank, game, score
FROM offers ANTI JOIN plays USING (user_id, game) LEFT JOIN scores USING (user_id, game)
QUALIFY rank <= 10"""

EXPLAIN_GAME_RECOMMENDATIONS = f"""
WITH {ITEM_BASED}
SELECT user_id, game, recommended.score, because_of, support,
       count(*) OVER (PARTITION BY user_id, game) AS n_reasons
FROM recommended JOIN reasons USING (user_id, game)
QUALIFY {row_number_sql("user_id, game", "round(reasons.score, 6) DESC, because_of")} = 1"""

RANK_UNPLAYED_PURCHASES = f"""
WITH {NEIGHBORS},
backlog AS (
    SELECT user_id, game FROM log
    WHERE behavior = 'purchase' AND user_id IS NOT NULL AND game IS NOT NULL
    EXCEPT SELECT user_id, game FROM log WHERE behavior = 'play'),
votes AS (SELECT user_id, neighbor AS game, score, rating FROM ratings JOIN neighbors USING (game)),
predicted AS (
    SELECT user_id, game, count(rating) AS n_ratings, sum(score * rating) / sum(score) AS prediction
    FROM backlog LEFT JOIN votes USING (user_id, game) GROUP BY ALL)
SELECT *, {row_number_sql("user_id", "round(prediction, 6) DESC NULLS LAST, game")} AS rank
FROM predicted"""

FIND_SIMILAR_GAMES = f"""
WITH {NEIGHBORS}
SELECT game AS target, rank, neighbor, score, support FROM neighbors
WHERE rank <= 10 AND game IN (SELECT game FROM lookup_targets)"""

SIMILAR_GAMES_FOR_ALL = f"""
WITH {NEIGHBORS}
SELECT game, rank, neighbor, score, support, count(*) OVER (PARTITION BY game) AS n_neighbors
FROM neighbors QUALIFY rank <= 10"""

GAME_SIMILARITY = f"""
WITH {NEIGHBORS}
SELECT game AS game_a, neighbor AS game_b, score, support FROM pairs WHERE game < neighbor"""

SIMILARITY_THRESHOLD_SWEEP = f"""
WITH {NEIGHBORS},
grid AS (
    FROM (VALUES (50), (70), (90)) p(percent_above), (VALUES (1), (10), (100)) s(support_above))
SELECT percent_above, support_above, count(*) FILTER (game < neighbor) AS n_pairs,
       count(DISTINCT game) AS n_games
FROM grid LEFT JOIN pairs ON round(score, 6) > percent_above / 100 AND support > support_above
GROUP BY ALL"""

GAME_FAMILIES = f"""
WITH RECURSIVE {NEIGHBORS},
links AS (SELECT game, neighbor FROM pairs WHERE round(score, 6) > 0.9 AND support > 10),
reached AS (
    SELECT game, game AS member FROM links
    UNION SELECT reached.game, neighbor FROM reached JOIN links ON member = links.game)
SELECT game, min(member) AS family, count(DISTINCT member) AS family_size
FROM reached GROUP BY game"""

_SIMILAR_USERS = f"""{LOG}, {RATINGS_OVER_ALL},
user_pairs AS (
    SELECT x.user_id, y.user_id AS neighbor_id, {COSINE} AS score, count(*) AS support
    FROM ratings x JOIN ratings y ON x.game = y.game AND x.user_id <> y.user_id
    WHERE x.user_id IN (SELECT user_id FROM lookup_targets) GROUP BY ALL),
closest AS (
    SELECT user_id, {row_number_sql("user_id", "round(score, 6) DESC, neighbor_id")} AS rank, neighbor_id,
           score, support
    FROM user_pairs WHERE {MEETS_THRESHOLDS} QUALIFY rank <= 10)"""

SIMILAR_USERS_FOR_TARGETS = f"WITH {_SIMILAR_USERS} SELECT * FROM closest"

RECOMMEND_GAMES_USER_BASED = f"""
WITH {_SIMILAR_USERS}, {LIKED},
candidates AS (
    SELECT closest.user_id, game, max(score) AS score
    FROM closest JOIN liked ON neighbor_id = liked.user_id GROUP BY ALL)
SELECT user_id, {row_number_sql("user_id", "round(score, 6) DESC, game")} AS rank, game, score
FROM candidates ANTI JOIN ratings USING (user_id, game) QUALIFY rank <= 10"""
