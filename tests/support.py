"""Helpers for comparing job output with reference SQL and hand-written rows."""

import importlib
import importlib.util
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextpick.cli import JOBS
from nextpick.runtime import BROADCAST_BYTES, FOREST_EXAMPLES, GROUP_ROWS, TILE_GAMES

TIGHT_LIMITS = {
    BROADCAST_BYTES.setting: 900,
    GROUP_ROWS.setting: 5,
    TILE_GAMES.setting: 14,
    FOREST_EXAMPLES.setting: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def get_job_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the float columns rounded to ignore noise."""
    exact_keys, float_keys = {}, {}
    for name, column in zip(table.column_names, table):
        if pa.types.is_floating(column.type):
            float_keys[name] = pc.round(pc.add(column, 1.234e-9), 6)
        elif pa.types.is_list(column.type):
            exact_keys[name] = pa.array(map(repr, column.to_pylist()), pa.string())
        else:
            exact_keys[name] = column
    keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point noise."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, actual_col, expected_col in zip(actual.column_names, actual, expected):
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast("int64")
            expected_col = expected_col.cast("int64")
        if pa.types.is_list(actual_col.type):
            actual_col = actual_col.cast(expected_col.type)
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} != {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, rounding floats to six decimal places."""
    rows = [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql_to_pandas(data_dir: Path, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def write_tables(data_dir: Path, **tables: pa.Table | dict) -> Path:
    for name, table in tables.items():
        pq.write_table(pa.table(table), data_dir / f"{name}.parquet")
    return data_dir


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )
