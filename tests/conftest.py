import os

import pytest

from tests.roughen import create_dirty_dataset
from tests.support import write_tables
from wickline.runtime import build_session, overridden

# Limits that real data reaches only at scale, lowered so that the test tables exceed them.
_TINY_LIMITS = {
    "wickline.operators.ordered.chunks.CHUNK_ROWS": 50,
    "wickline.operators.ordered.quantiles.BRACKET_ROWS": 40,
    "wickline.operators.ordered.running_quantile.TILE_ROWS": 30,
    "wickline.operators.collector.BLOCK_FRAMES": 2_000,
    "wickline.operators.hindsight.GROUP_EPOCHS": 5,
    "wickline.operators.hindsight.TASK_ROWS": 4_000,
    "wickline.operators.hindsight.WEEK_ROWS": 100,
    "wickline.operators.scoring.BROADCAST_ROWS": 2,
    "wickline.operators.correlations.BAND_SYMBOLS": 8,
    "wickline.sources.topics.ONE_TASK_MESSAGES": 10,
    "wickline.sources.upserts.MERGED_RUNS": 2,
    "wickline.streaming.job.SMALL_BATCH_ROWS": 10,
    "wickline.runtime.LOOKUP_ROWS": 1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The tests run many short queries, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("wickline-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_tables(tables, tmp_path_factory):
    return create_dirty_dataset(tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_limits(monkeypatch):
    for name, value in _TINY_LIMITS.items():
        monkeypatch.setattr(name, value)


@pytest.fixture
def foreign_session(spark):
    """Override the library's session defaults with a different time zone and automatic broadcast joins disabled."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield
