"""Data quality reports for reviewing the inputs before training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextpick.functions.numbers import finite_number
from nextpick.operators.catalog import distinct_catalog
from nextpick.operators.filters import PLAY, PURCHASE, USER_AND_GAME, filter_not_null


def count_log_problems(raw_log: DataFrame) -> DataFrame:
    """Count the rows affected by each type of data quality problem in a single scan."""
    count_exprs = {
        "no_user": "if(user_id IS NULL, copies, 0)",
        "no_game": "if(game IS NULL, copies, 0)",
        "no_hours": "if(hours IS NULL, copies, 0)",
        "bad_hours": "if(hours IS NOT NULL AND number IS NULL, copies, 0)",
        "negative_hours": "if(number < 0, copies, 0)",
        "other_behavior": f"if(behavior IN ('{PLAY}', '{PURCHASE}'), 0, copies)",
        "repeated_row": "copies - 1",
    }
    is_play = F.expr(
        f"behavior = '{PLAY}' AND user_id IS NOT NULL AND game IS NOT NULL"
    )
    # Only plays need a second grouping. All other rows are aggregated map-side into one group.
    per_play = (
        raw_log.groupBy(*raw_log.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("number", finite_number(F.col("hours").cast("string")))
        .groupBy(*(F.when(is_play, F.col(name)) for name in USER_AND_GAME))
        .agg(
            *(
                F.expr(f"sum({expr}) AS {problem}")
                for problem, expr in count_exprs.items()
            ),
            (F.sum(F.when(is_play, F.col("copies"))) - 1).alias("repeated_play"),
            F.sum("copies").alias("total_rows"),
        )
    )
    problems = [*count_exprs, "repeated_play"]
    totals = per_play.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in [*problems, "total_rows"])
    )
    report = totals.unpivot("total_rows", problems, "problem", "n_rows")
    return report.select("problem", "n_rows", "total_rows")


def _null_mask(columns: list[str]) -> Column:
    """Return a bitmask in which bit i is set if column i is null."""
    bits = (f"if(`{name}` IS NULL, {1 << i}, 0)" for i, name in enumerate(columns))
    return F.expr(" | ".join(bits)).alias("missing")


def count_missing_fields(catalog: DataFrame) -> DataFrame:
    """For each column, count the distinct rows where it is null and where it is the only null."""
    per_column = ", ".join(
        f"struct('{name}' AS column_name, count_if(missing & {1 << i} > 0) AS n_missing, "
        f"count_if(missing = {1 << i}) AS n_only_missing)"
        for i, name in enumerate(catalog.columns)
    )
    null_masks = distinct_catalog(catalog, _null_mask(catalog.columns))
    return null_masks.selectExpr(f"array({per_column}) AS report").select(
        F.inline("report")
    )


def count_title_matches(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the catalog rows and complete movies for each rated title and add a match status."""
    rating_counts = (
        filter_not_null(ratings, "title")
        .groupBy("title")
        .agg(F.count("*").alias("n_ratings"))
    )
    catalog_counts = (
        distinct_catalog(
            filter_not_null(catalog, "title"), "title", _null_mask(catalog.columns)
        )
        .groupBy("title")
        .agg(
            F.count("*").alias("n_catalog"),
            F.count_if(F.col("missing") == 0).alias("n_movies"),
        )
    )
    status = (
        F.when(F.col("n_catalog") == 0, "unknown")
        .when(F.col("n_movies") == 0, "incomplete")
        .when(F.col("n_movies") == 1, "matched")
        .otherwise("ambiguous")
    )
    match_counts = rating_counts.join(catalog_counts, "title", "left").fillna(
        0, ["n_catalog", "n_movies"]
    )
    return match_counts.withColumn("status", status)
