"""Spark session helpers for exercising large-data code paths and running tests concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.hot_keys import ROWS_PER_SLICE_CONF
from kerbflow.operators.lookup import BROADCAST_BYTES_CONF

# Disable broadcast joins, lower the hot-key threshold and use a fractional-hour UTC offset.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_CONF: "0",
    ROWS_PER_SLICE_CONF: "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def create_isolated_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a separate session so that ``conf`` does not leak into other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().simpleString()


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Call ``run`` concurrently with the parameters of each selected test that uses the fixture.

    Yields futures keyed by test name. Small jobs spend most of their time planning and waiting, so
    running several concurrently takes little longer than running one.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {test.name: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
