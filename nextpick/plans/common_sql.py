"""Shared DuckDB SQL for the reference queries: typed rows, ratings, similarity and vectors.

These fragments implement the definitions directly, without optimization, so they are suitable for
verifying the jobs but not for large datasets.
"""

from nextpick.sources.files import CATALOG_COLUMNS


def finite_number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    number = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def is_valid_vector(expr: str, size: int) -> str:
    return f"len({expr}) = {size} AND len(list_filter({expr}, lambda x: isfinite(x))) = {size}"


def row_number_sql(partition_by: str, order_by: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER)"


def _ratings_cte(mean_filter: str) -> str:
    return f"""
rated AS (
    SELECT user_id, game, hours, mean_hours,
           CASE WHEN mean_hours <> 0 AND hours IS NOT NULL
                THEN least(5, 3 * hours / mean_hours) END AS rating
    FROM (SELECT *, avg(hours) OVER (PARTITION BY user_id) AS mean_hours
          FROM log WHERE user_id IS NOT NULL AND game IS NOT NULL AND {mean_filter})
    WHERE behavior = 'play'),
ratings AS (SELECT user_id, game, hours, rating FROM rated WHERE rating IS NOT NULL)"""


LOG = f"""
log AS (SELECT user_id, game, behavior, {finite_number("hours")} AS hours FROM play_log)"""

FEED = f"""
feed AS (SELECT * REPLACE ({finite_number("hours")} AS hours) FROM play_feed)"""

LATEST_FIRST = "reported_at DESC NULLS LAST, event_id DESC"

PLAYS = """
plays AS (
    SELECT user_id, game, hours FROM log
    WHERE behavior = 'play' AND user_id IS NOT NULL AND game IS NOT NULL AND hours IS NOT NULL)"""

RATINGS_OVER_ALL = _ratings_cte("true")
RATINGS_OVER_PLAYS = _ratings_cte("behavior = 'play'")

LIKED = """
liked AS (
    SELECT user_id, game, max(rating) AS rating FROM ratings
    WHERE round(rating, 6) >= 4 GROUP BY ALL)"""

COSINE = """coalesce(sum(x.rating * y.rating)
               / nullif(sqrt(sum(x.rating * x.rating) * sum(y.rating * y.rating)), 0), 0)"""

MEETS_THRESHOLDS = "round(score, 6) > 0.7 AND support > 10"

PAIRS = f"""
pairs AS (
    SELECT x.game, y.game AS neighbor, {COSINE} AS score, count(*) AS support
    FROM ratings x JOIN ratings y ON x.user_id = y.user_id AND x.game <> y.game
    GROUP BY ALL),
neighbors AS (
    SELECT *, {row_number_sql("game", "round(score, 6) DESC, neighbor")} AS rank
    FROM pairs WHERE {MEETS_THRESHOLDS})"""

NEIGHBORS = f"{LOG}, {RATINGS_OVER_ALL}, {PAIRS}"

RECOMMENDATIONS_FROM_LOG = f"""{RATINGS_OVER_ALL}, {PAIRS}, {LIKED},
reasons AS (
    SELECT user_id, neighbor AS game, score, liked.game AS because_of, support
    FROM liked JOIN neighbors USING (game)),
recommended AS (
    SELECT user_id, {row_number_sql("user_id", "round(max(score), 6) DESC, game")} AS rank, game,
           max(score) AS score
    FROM reasons ANTI JOIN liked USING (user_id, game)
    GROUP BY user_id, game QUALIFY rank <= 10)"""

ITEM_BASED = f"{LOG}, {RECOMMENDATIONS_FROM_LOG}"

FACTORS = f"""
users AS (
    SELECT user_id, CAST(factors AS DOUBLE[]) AS u FROM user_factors
    WHERE {is_valid_vector("factors", 8)}),
games AS (
    SELECT game, CAST(factors AS DOUBLE[]) AS g FROM game_factors
    WHERE {is_valid_vector("factors", 8)})"""

IS_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for column in CATALOG_COLUMNS)

TOKENS = rf"""
movies AS MATERIALIZED (
    SELECT row_number() OVER () AS movie, *
    FROM (SELECT DISTINCT * FROM movie_catalog WHERE {IS_COMPLETE})),
split AS (
    SELECT *, regexp_replace(lower(description), '[ \t\n\v\f\r]+$', '') AS trimmed,
           CASE WHEN description = '' THEN [''] WHEN trimmed = '' THEN []
                ELSE regexp_split_to_array(trimmed, '[ \t\n\v\f\r]') END AS token_raw,
           (SELECT coalesce(list(word), []) FROM stop_words) AS stops
    FROM movies),
tokenized AS (
    SELECT movie, row_index, title, description, token_raw,
           list_filter(token_raw, lambda token: NOT list_contains(stops, token)) AS tokens
    FROM split),
words AS (SELECT movie, unnest(tokens) AS word FROM tokenized)"""

VECTOR_COLUMNS = ", ".join(f"v{dim}" for dim in range(1, 6))

_MEANS = ", ".join(
    f"coalesce(sum(CAST(embedding[{dim}] AS DOUBLE)) / count(word), 0) AS v{dim}"
    for dim in range(1, 6)
)

MOVIE_VECTORS = f"""{TOKENS},
means AS (
    SELECT movie, row_index, title, description, CAST(count(word) AS INTEGER) AS n_tokens,
           CAST(count(embedding) AS INTEGER) AS n_known, {_MEANS}
    FROM movies LEFT JOIN words USING (movie)
    LEFT JOIN (FROM word_vectors WHERE {is_valid_vector("embedding", 5)}) USING (word)
    GROUP BY movie, row_index, title, description),
embedded AS (
    SELECT *, [{VECTOR_COLUMNS}] AS vector, sqrt(list_dot_product(vector, vector)) AS norm
    FROM means)"""
