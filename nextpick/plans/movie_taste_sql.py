"""DuckDB SQL equivalents of the ``movie_taste`` jobs that require no training."""

from nextpick.plans.common_sql import MOVIE_VECTORS, VECTOR_COLUMNS

MOVIE_TRAINING_SET = f"""
WITH {MOVIE_VECTORS}
SELECT title, CAST(rating AS DOUBLE) AS rating, {VECTOR_COLUMNS}
FROM embedded JOIN personal_ratings USING (title) WHERE isfinite(rating)"""

UNSEEN_MOVIES = f"""
WITH {MOVIE_VECTORS}
SELECT DISTINCT ON (title, description) title, {VECTOR_COLUMNS}
FROM embedded ANTI JOIN personal_ratings USING (title)"""
