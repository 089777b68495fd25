from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from kithgraph import build_session, settings
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Thousands of tiny tasks do not benefit from large memory pages or the optimising JIT compiler, and their
        # generated code needs a larger code cache.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("kithgraph tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with very low size thresholds, so that small inputs exercise the skew-handling code paths.

    Its time zone is far from UTC, to check that results do not depend on the session time zone.
    """
    session = spark.newSession()
    limits = {
        settings.HOT_KEY_ROWS: 12,
        settings.BLOCK_IDS: 4,
        settings.POPULAR_DEGREE: 12,
        settings.TASK_EDGES: 120,
        settings.BROADCAST_BYTES: 1,
        settings.COMPACT_AFTER: 2,
        settings.BUCKET_ROWS: 150,
    }
    for setting, value in limits.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the generated datasets, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return datasets.write_dataset(
        tmp_path_factory.mktemp("odd"), **datasets.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def _background():
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _background):
    """Run ``check(case)`` concurrently for all selected cases of this test, and report the current case's result.

    Small Spark jobs spend most of their time in query planning, so running them concurrently is several times faster.
    """
    pool, futures = _background

    def run(check):
        if request.node.nodeid not in futures:
            for item in request.session.items:
                if getattr(item, "function", None) is request.function:
                    futures[item.nodeid] = pool.submit(
                        check, *item.callspec.params.values()
                    )
        return futures[request.node.nodeid].result()

    return run
