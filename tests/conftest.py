import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nextpick.runtime import STARTUP_SETTINGS, session_settings
from tests.awkward_tables import build_tables
from tests.support import TIGHT_LIMITS, write_tables

# The optimizing JIT compiler costs more time than it saves on inputs this small.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = STARTUP_SETTINGS | {
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with SparkSession.builder.master("local[*]").config(
        map=settings
    ).getOrCreate() as session:
        yield session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> Path:
    return samples / "sf0.01"


@pytest.fixture(scope="session")
def large_sample(samples) -> Path:
    return samples / "sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    tables = {name: table.slice(0, 0) for name, table in build_tables().items()}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def tight_limits(spark):
    """Lower the size thresholds so small inputs use the query plans meant for large ones."""
    with session_settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["usual_limits", "tight_limits"])
def any_limits(request):
    """Run a test with both default and lowered thresholds to cover both kinds of query plan."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def side_by_side(spark):
    """Run ``check(session, name)`` concurrently for all selected cases of a test.

    Small jobs spend most of their time in query planning, so several can share the cores. Each
    case gets its own session and is reported separately.
    """
    futures_by_test = {}

    def run(request, check):
        test = request.function
        if test not in futures_by_test:
            cases = [item for item in request.session.items if item.function is test]
            with ThreadPoolExecutor(5) as pool:
                futures_by_test[test] = {
                    case: pool.submit(
                        check, spark.newSession(), case.callspec.params["name"]
                    )
                    for case in cases
                }
        futures_by_test[test][request.node].result()

    return run
