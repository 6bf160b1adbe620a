import os
from pathlib import Path

import pytest

from tests import hostile
from tests.builders import Tables
from tourlake.operators.ordering import MAX_WINDOW_ROWS_SETTING
from tourlake.session import build_session
from tourlake.sources.snapshot import Snapshot
from tourlake.sources.warehouse import Warehouse

# Tests run many tiny queries, for which the optimizing JIT compiler costs more than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tourlake-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Honolulu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory) -> str:
    return hostile.write(tmp_path_factory.mktemp("hostile"), seed=7)


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session that forces large-table plans: no automatic broadcast joins, and partitioned rankings."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_WINDOW_ROWS_SETTING, "5")
    return session


@pytest.fixture
def start(spark, tmp_path):
    """Provide a factory that writes test tables and returns a warehouse seeded from them, plus the inbox snapshot."""

    def create_warehouse_and_inbox(tables: Tables) -> tuple[Warehouse, Snapshot]:
        inbox = Snapshot.of_folder(spark, tables.write(tmp_path / "tables"))
        return Warehouse(spark, str(tmp_path / "warehouse")).create(inbox), inbox

    return create_warehouse_and_inbox
