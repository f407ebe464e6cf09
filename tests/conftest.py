"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelrank.plans.dataset import Dataset
from reelrank.runtime import (
    BLOCK_MOVIES,
    BUCKET_KEYS,
    BUCKET_ROWS,
    HOT_KEY_ROWS,
    build_session,
)
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import QueryResults


def pytest_collection_modifyitems(items):
    """Run tests that wait for background queries last, so that the other tests overlap with those queries."""
    items.sort(key=lambda item: item.get_closest_marker("background") is not None)


@pytest.fixture(scope="session", autouse=True)
def start_background_queries(request):
    for item in request.session.items:
        for mark in item.iter_markers("background"):
            fixture_name, *query_names = mark.args
            request.getfixturevalue(fixture_name).start(query_names)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster with the optimizing (C2) JIT compiler disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Create a session that forces large-scale code paths on small tables: shuffle joins, hot keys and many blocks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for limit, value in {
        BUCKET_ROWS: 300,
        BUCKET_KEYS: 40,
        HOT_KEY_ROWS: 20,
        BLOCK_MOVIES: 12,
    }.items():
        session.conf.set(limit.name, value)
    return session


@pytest.fixture(scope="session")
def pool():
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample(spark, pool):
    return QueryResults(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), pool
    )


@pytest.fixture(scope="session")
def odd(spark, pool, tmp_path_factory):
    return QueryResults(
        spark,
        write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        pool,
    )


@pytest.fixture(scope="session")
def cramped(cramped_spark, pool, odd):
    return QueryResults(cramped_spark, odd.folder, pool)


@pytest.fixture(scope="session")
def empty(spark, pool, tmp_path_factory):
    return QueryResults(spark, write_tables(tmp_path_factory.mktemp("empty"), {}), pool)


@pytest.fixture(scope="session")
def odd_data(spark, odd):
    return Dataset(spark, odd.folder)
