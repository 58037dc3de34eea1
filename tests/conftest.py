from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.session import start_session
from shoptrail.warehouse import Warehouse
from tests.awkward import (
    write_edge_case_tables,
    write_batched_tables,
    write_empty_tables,
)

MAX_CONCURRENT_CASES = 6


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "500",
            # The same plans run on several datasets; a larger codegen cache avoids recompilation.
            "spark.sql.codegen.cache.maxEntries": "5000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def database_url(spark, tmp_path):
    """Return the JDBC URL of an empty Derby database embedded in Spark's JVM (opens no port)."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def batched_dir(spark, tmp_path_factory):
    return write_batched_tables(tmp_path_factory.mktemp("batched"))


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Run ``check(**params)`` concurrently for a test's selected cases and report the current one.

    Queries on small tables mostly wait on short sequential jobs, so the cases parallelize well.
    """

    def run_cases(check) -> None:
        if request.node not in finished_cases:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
                for case in cases:
                    finished_cases[case] = pool.submit(check, **case.callspec.params)
        finished_cases[request.node].result()

    return run_cases


@pytest.fixture
def plans_run(spark):
    """Run a function and return the final plan nodes of each query it executed."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.range(0).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def capture_plans(action) -> list[list[str]]:
        first_id = get_latest_execution_id() + 1
        action()
        graphs = [
            status_store.planGraph(execution_id).allNodes()
            for execution_id in range(first_id, get_latest_execution_id())
        ]
        return [
            [nodes.apply(i).desc() for i in range(nodes.size())] for nodes in graphs
        ]

    return capture_plans


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
