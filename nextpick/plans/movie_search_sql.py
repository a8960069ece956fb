"""DuckDB SQL equivalents of the ``movie_search`` jobs that require no training."""

from nextpick.plans.common_sql import MOVIE_VECTORS, row_number_sql

SCORE_MOVIES_AGAINST_TARGETS = f"""
WITH {MOVIE_VECTORS}
SELECT x.title AS target, x.row_index AS target_index, y.title, y.row_index,
       list_dot_product(x.vector, y.vector) / nullif(x.norm * y.norm, 0) AS score
FROM embedded x, embedded y WHERE x.title IN (SELECT title FROM lookup_targets)"""

SIMILAR_MOVIES_STORED_VECTORS = f"""
SELECT target, {row_number_sql("target", "round(score, 6) DESC, title, row_index")} AS rank,
       title, row_index, score
FROM ({SCORE_MOVIES_AGAINST_TARGETS}) WHERE score IS NOT NULL QUALIFY rank <= 30"""

LEAST_SIMILAR_MOVIES = f"""
SELECT target, {row_number_sql("target", "round(score, 6), title, row_index")} AS rank,
       title, row_index, score
FROM ({SCORE_MOVIES_AGAINST_TARGETS}) WHERE score IS NOT NULL QUALIFY rank <= 30"""

GENRE_SIMILARITY_REPORT = f"""
WITH {MOVIE_VECTORS},
members AS (
    SELECT movie, vector, norm, unnest(list_distinct(string_split(genre, '|'))) AS own
    FROM embedded JOIN movies USING (movie) WHERE norm > 0)
SELECT x.own AS genre_a, y.own AS genre_b, count(*) AS n_pairs,
       avg(list_dot_product(x.vector, y.vector) / (x.norm * y.norm)) AS mean_score
FROM members x JOIN members y ON x.own <= y.own AND x.movie <> y.movie
WHERE x.own <> '' GROUP BY ALL"""
