from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from haulbook.session import build_session
from haulbook.sources import schemas
from haulbook.sources.snapshot import Snapshot
from tests.support.awkward import generate_edge_case_records
from tests.support.builders import LOW_THRESHOLD_CONF, settings, write_snapshot

DEFAULT_SEED = 7


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale", default="sf0.001", help="the folder under TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="the seed of the generated snapshot",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving time. No result may depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def awkward_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    seed = request.config.getoption("--seed", DEFAULT_SEED)
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_records(seed)
    )


@pytest.fixture
def partitioned_dir(spark: SparkSession, awkward_dir: str, tmp_path: Path) -> str:
    """Return the edge-case snapshot with its events partitioned by month, as a large table would be."""
    for table in (*schemas.RECORD_TABLES, *schemas.FEEDS):
        name = f"{table.name}.parquet"
        if table == schemas.EXTRACTION_EVENT:
            events = Snapshot(spark, awkward_dir).events.selectExpr(
                "*", "month(event_time) AS month"
            )
            events.write.partitionBy("month").parquet(str(tmp_path / name))
        else:
            (tmp_path / name).symlink_to(f"{awkward_dir}/{name}")
    return str(tmp_path)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample snapshot with default thresholds, then the skewed edge-case snapshot with low thresholds."""
    if request.param == "awkward":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_dir")
