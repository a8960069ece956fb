"""DuckDB reference queries for the ``movie_features`` jobs that require no training."""

from nextpick.plans.common_sql import MOVIE_VECTORS, TOKENS, VECTOR_COLUMNS

COMPOSE_MOVIE_TEXT = """
SELECT row_index, title, genre || ' ' || writer_1 || ' ' || description AS full_description
FROM movie_catalog"""

ONE_HOT_LEAD_CAST = f"""
WITH {TOKENS},
leads AS (
    SELECT cast_1,
           CAST(row_number() OVER (ORDER BY count(*) DESC, cast_1) - 1 AS INTEGER) AS cast_index,
           CAST(count(*) OVER () - 1 AS INTEGER) AS vector_size
    FROM movies GROUP BY cast_1)
SELECT row_index, title, cast_1, cast_index, vector_size,
       nullif(cast_index, vector_size) AS hot_position
FROM movies JOIN leads USING (cast_1)"""

TOKENIZE_DESCRIPTIONS = (
    f"WITH {TOKENS} SELECT row_index, title, token_raw, tokens FROM tokenized"
)

DESCRIPTION_VOCABULARY = f"""
WITH {TOKENS}
SELECT word, count(*) AS occurrences, count(DISTINCT movie) AS n_movies FROM words GROUP BY word"""

EMBED_MOVIES_STORED_VECTORS = f"""
WITH {MOVIE_VECTORS}
SELECT row_index, title, n_tokens, n_known, {VECTOR_COLUMNS} FROM embedded"""
