"""Spark runtime utilities: size limits, session defaults and shared scratch storage."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextpick import filesystem


@dataclass(frozen=True)
class Limit:
    """A size threshold at which a job switches plans. The Spark config ``setting`` overrides it."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


BROADCAST_BYTES = Limit("spark.nextpick.maxBroadcastBytes", 128 * 1024 * 1024)
ITERATION_BYTES = Limit("spark.nextpick.maxIterationBytes", 256 * 1024 * 1024)
GROUP_ROWS = Limit("spark.nextpick.maxGroupRows", 250_000)
TILE_GAMES = Limit("spark.nextpick.maxTileGames", 512)
FOREST_EXAMPLES = Limit("spark.nextpick.maxForestExamples", 5_000)

# Rows are narrow but expensive to process, so split partitions well below Spark's default size.
_SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Recommended config for creating a session. Jobs leave the caller's session unchanged.
STARTUP_SETTINGS = _SKEW_SETTINGS | {
    # Loopback TCP between an executor and its Python workers can stall under load.
    "spark.python.unix.domain.socket.enabled": "true",
    # Above 2,000 partitions, Spark otherwise averages shuffle block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

Value = TypeVar("Value")
Result = TypeVar("Result")

_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each query in the block, for jobs that materialize every step.

    Spark otherwise keeps them until the shuffle dependency is garbage collected.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {config_key: "true"})


def task_count(
    spark: SparkSession,
    total_work: float = 0,
    max_per_task: float = 1,
    min_per_task: float = 0,
) -> int:
    """Return a task count that uses every core and gives each task at most ``max_per_task`` work.

    ``min_per_task`` is the smallest workload that justifies a task's overhead. If there is less
    than that per core, parallelism is reduced, down to two tasks.
    """
    parallelism = spark.sparkContext.defaultParallelism
    if min_per_task:
        parallelism = min(parallelism, max(2, math.ceil(total_work / min_per_task)))
    return max(parallelism, math.ceil(total_work / max_per_task))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives them: ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nextpick-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/nextpick-{purpose}-{uuid.uuid4().hex}"


@cache
def _session_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Return this session's scratch folder, which is deleted when the application exits."""
    folder = f"{parent}/nextpick-scratch-{uuid.uuid4().hex}"
    fs, path = filesystem.locate(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, rather than when the session ends."""
    folder = new_shared_path(spark, "scratch")
    token = _scoped_scratch.set(folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        fs, path = filesystem.locate(spark, folder)
        fs.delete(path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and store the result as a scratch table in the shared folder.

    Unlike a cache, the table survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics. It is read back in ``spark``, by default the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, spark, _scratch_path(spark))


class ScratchSlot:
    """Scratch storage for an iterative job that retains only the latest iteration's table."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous table, which must not be read afterwards."""
        previous_path, self._path = self._path, _scratch_path(self._spark)
        materialized = _write_and_reload(rows, self._spark, self._path)
        if previous_path is not None:
            fs, path = filesystem.locate(self._spark, previous_path)
            fs.delete(path, True)
        return materialized


def _scratch_path(spark: SparkSession) -> str:
    folder = _scoped_scratch.get() or _session_scratch_folder(
        spark, get_shared_folder(spark)
    )
    return f"{folder}/{uuid.uuid4().hex}"


def _write_and_reload(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def map_concurrently(
    spark: SparkSession, job: Callable[[Value], Result], inputs: Iterable[Value]
) -> list[Result]:
    """Run one Spark job per input concurrently, to use cores that would otherwise be idle."""
    inputs = list(inputs)
    with ThreadPoolExecutor(max(len(inputs), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), value
            )
            for value in inputs
        ]
        return [future.result() for future in futures]


def materialize_concurrently(
    spark: SparkSession, job: Callable[[Value], DataFrame], inputs: Iterable[Value]
) -> list[DataFrame]:
    """Run expensive jobs with ``map_concurrently``, keeping only their materialized results.

    Shuffle files are deleted after each step, and a job's scratch tables once its result is stored.
    """

    def run_and_materialize(value: Value) -> DataFrame:
        path = _scratch_path(spark)
        with scratch_scope(spark):
            return _write_and_reload(job(value), spark, path)

    with eager_shuffle_cleanup(spark):
        return map_concurrently(spark, run_and_materialize, inputs)
