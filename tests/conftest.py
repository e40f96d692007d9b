import os
from pathlib import Path

import pytest

from sitebeacon.operators.skew import MIN_HOT_KEY_ROWS_SETTING
from sitebeacon.session import build_session, settings
from tests.messy import generate_messy_rows
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with daylight saving, to expose time-zone-dependent results."""
    session = build_session(
        "sitebeacon-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("messy"), **generate_messy_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["plain", "sliced"])
def either_plan(request, spark):
    """Run a test twice: without skew handling, and with a hot key threshold low enough to trigger it."""
    with settings(
        spark,
        {MIN_HOT_KEY_ROWS_SETTING: "2" if request.param == "sliced" else "1000000"},
    ):
        yield request.param
