"""Column expressions shared across operators, using only built-in Spark functions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark's subexpression elimination skips lambdas, so it would otherwise be recomputed per element.
    """
    return F.transform(F.array(value), body)[0]


def content_key(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a compact shuffle key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def literal_table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small DataFrame inlined in the query plan, so executors need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.tvf.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
