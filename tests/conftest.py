import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from nearkin import limits
from nearkin.session import build_session
from tests.shops import write_empty_shop, write_edge_case_shop

# Limits low enough for a few hundred rows to trigger the skew-handling code paths.
LOW_LIMITS = {
    limits.GROUP_ROWS: 25,
    limits.GROUP_VECTORS: 6,
    limits.JOIN_TILE_ROWS: 8,
    limits.VECTOR_TILE_ROWS: 60,
    limits.HUB_DEGREE: 10,
    limits.COPIES: 1,
    limits.BROADCAST_NUMBERS: 0,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("nearkin-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark) -> SparkSession:
    """Return a session with low limits, auto-broadcast disabled, and a different partition count and time zone."""
    session = spark.newSession()
    for limit, value in LOW_LIMITS.items():
        session.conf.set(limit.setting, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_empty_shop(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture(scope="module")
def pool():
    """Yield a thread pool for precomputing query results; on small data, a single query leaves most cores idle."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)
