import os
from pathlib import Path

import pytest

from sessionmart import build_session
from tests import messy_feeds
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with past midnight DST transitions, to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("messy"), **messy_feeds.generate_feeds()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))
