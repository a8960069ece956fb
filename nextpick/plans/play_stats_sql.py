"""DuckDB SQL equivalents of the ``play_stats`` jobs."""

from nextpick.plans.common_sql import (
    LIKED,
    LOG,
    PLAYS,
    RATINGS_OVER_ALL,
    RATINGS_OVER_PLAYS,
)


def favorites_cte(table: str) -> str:
    return f"""
levels AS (
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY hours DESC) AS level FROM {table}),
firsts AS (SELECT user_id, game AS favorite, hours AS max_hours FROM levels WHERE level = 1),
seconds AS (
    SELECT user_id, game AS second_favorite, hours AS second_hours FROM levels WHERE level = 2)"""


GAME_POPULARITY = """
SELECT game, count(*) AS n_plays, count(DISTINCT user_id) AS n_players
FROM play_log WHERE behavior = 'play' AND game IS NOT NULL GROUP BY game"""

TOP_PLAYED_GAMES = f"""
SELECT CAST(row_number() OVER (ORDER BY n_plays DESC, game) AS INTEGER) AS rank, game, n_plays
FROM ({GAME_POPULARITY}) QUALIFY rank <= 10"""

RATINGS_FROM_ALL_ROWS = f"WITH {LOG}, {RATINGS_OVER_ALL} SELECT * FROM rated"

RATINGS_FROM_PLAY_ROWS = f"WITH {LOG}, {RATINGS_OVER_PLAYS} SELECT * FROM rated"

LIKED_GAMES = f"WITH {LOG}, {RATINGS_OVER_ALL}, {LIKED} SELECT * FROM liked"

TARGET_USER_HISTORY = f"""
WITH {LOG}, {RATINGS_OVER_PLAYS}
SELECT user_id, game, hours, rating FROM rated
WHERE hours IS NOT NULL AND user_id IN (SELECT user_id FROM lookup_targets)"""

USERS_BY_ENGAGEMENT = f"""
WITH {LOG}, {PLAYS}
SELECT user_id, count(*) AS n_plays, avg(hours) AS mean_hours,
       row_number() OVER (ORDER BY round(avg(hours), 9) DESC, user_id) AS rank
FROM plays GROUP BY user_id"""

ACTIVE_USERS = f"""
WITH {LOG}, {PLAYS}
SELECT user_id, count(*) AS n_plays FROM plays GROUP BY user_id HAVING n_plays > 2"""

ACTIVE_USER_PLAYS = f"""
WITH {LOG}, {PLAYS}
SELECT *, count(*) OVER (PARTITION BY user_id) AS n_plays FROM plays QUALIFY n_plays > 2"""

FAVORITE_GAMES = f"WITH {LOG}, {PLAYS}, {favorites_cte('plays')} SELECT * FROM firsts"

SECOND_FAVORITE_GAMES = (
    f"WITH {LOG}, {PLAYS}, {favorites_cte('plays')} SELECT * FROM seconds"
)

PLAYS_WITH_FAVORITES = f"""
WITH {LOG}, {PLAYS}, {favorites_cte("plays")}
SELECT * FROM plays JOIN firsts USING (user_id) JOIN seconds USING (user_id)"""
