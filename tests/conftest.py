import os
from pathlib import Path

import pytest

from tests import samples
from wordtide.session import build_session, overridden
from wordtide.storage import CHECKPOINT_SETTING, Location

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
            # Recovery tests lose shuffle output far more often than any cluster would.
            "spark.stage.maxConsecutiveAttempts": "100",
            # Small buffers, fewer files and no optimising JIT compiler speed up the thousands of tiny test jobs.
            "spark.default.parallelism": "4",
            "spark.buffer.pageSize": "1m",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Dderby.system.home={base_dir}"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Write small tables containing nulls, duplicates, late-arriving rows, hot keys and edge-case text."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(samples.make_edge_case_tables(), []),
    )


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "team's table"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins so query plans match those used at scale."""
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
