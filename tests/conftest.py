import os
import uuid
from pathlib import Path

import pytest

from bunkflow.operators.parallel import parallel_map
from bunkflow.session import build_session
from bunkflow.sources.database import Database
from bunkflow.sources.schemas import MUTABLE_SPECS
from tests.brute_force import replay_table
from tests.building import make_edge_case_tables, write_source
from tests.comparing import read_source_rows

_JVM_MEMORY_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Fail any test that runs a join without join keys.
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.bunkflow.idPartitions": "3",
        # The tests run many tiny queries, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": f"-Xms3g -XX:TieredStopAtLevel=1 {_JVM_MEMORY_OPTIONS}",
    }
    session = build_session("bunkflow tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small data spans several partitions, as large data would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def after_the_log(odd, tmp_path_factory):
    """Write the edge-case tables, replaying the request log onto the named ones without using Spark."""

    def write_replayed_source(*names: str) -> str:
        log = read_source_rows(odd, "api_request")
        replayed = {
            name: list(
                replay_table(
                    MUTABLE_SPECS[name], read_source_rows(odd, name), log
                ).elements()
            )
            for name in names
        }
        return write_source(
            tmp_path_factory.mktemp("later"), **make_edge_case_tables() | replayed
        )

    return write_replayed_source


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_each_source(spark, sample, odd, empty):
    """Run a check against the sample, edge-case and empty sources in parallel."""

    def run(check):
        def check_source(source: str) -> None:
            try:
                check(source)
            except Exception as error:
                error.add_note(f"source: {source}")
                raise

        parallel_map(spark, [sample, odd, empty], check_source)

    return run


@pytest.fixture
def make_source(tmp_path_factory):
    """Write a source directory from rows keyed by table name. Unspecified tables are empty."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def database(spark):
    """Create an in-memory Derby database in the Spark JVM."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    return Database(url, max_connections=4, rows_per_connection=50)
