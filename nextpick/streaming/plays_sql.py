"""DuckDB reference queries for the ``plays`` streams' output once all input is processed."""

from nextpick.plans.common_sql import FEED, LATEST_FIRST, LOG, row_number_sql
from nextpick.plans.ingest_sql import LOG_LINES
from nextpick.plans.play_stats_sql import LIKED_GAMES

STREAM_INGEST_PLAY_LOG = f"""
WITH {LOG_LINES}
SELECT file_name, count(*) FILTER (NOT malformed) AS n_accepted,
       count(*) FILTER (malformed) AS n_rejected
FROM typed GROUP BY file_name"""

STREAM_GAME_POPULARITY = f"""
WITH {LOG}
SELECT game, count(*) AS n_plays, sum(hours) AS total_hours FROM log
WHERE behavior = 'play' AND game IS NOT NULL GROUP BY game"""

STREAM_UPSERT_LATEST_HOURS = f"""
WITH {FEED}
SELECT user_id, game, hours, make_timestamp(epoch_us(reported_at)) AS reported_at, event_id
FROM feed
WHERE behavior = 'play' AND user_id IS NOT NULL AND game IS NOT NULL AND hours IS NOT NULL
QUALIFY {row_number_sql("user_id, game", LATEST_FIRST)} = 1"""

STREAM_LIKED_GAMES = LIKED_GAMES

STREAM_DAILY_TOP_GAMES = f"""
SELECT play_date, {row_number_sql("play_date", "n_events DESC, game")} AS rank, game, n_events
FROM (SELECT CAST(make_timestamp(epoch_us(reported_at)) AS DATE) AS play_date, game,
             count(DISTINCT event_id) AS n_events
      FROM play_feed WHERE behavior = 'play' AND game IS NOT NULL AND reported_at IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 10"""
