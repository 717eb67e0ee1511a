"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

import socket
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results. Adaptive query execution splits skewed join partitions and sizes output files.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Unix domain sockets avoid a 40 ms TCP delayed ACK on every Python job, and a model fit runs hundreds of jobs.
# Clusters benefit equally, but must first set ``spark.python.unix.domain.socket.dir`` to a short path.
LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": str(hasattr(socket, "AF_UNIX")).lower()
}

MAX_CONCURRENT_JOBS = 12


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to spark-submit is used."""
    local_settings = LOCAL_DEFAULTS if master and master.startswith("local") else {}
    conf = SparkConf().setAll(
        list({**SESSION_DEFAULTS, **local_settings, **(settings or {})}.items())
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("factorloom").config(conf=conf).getOrCreate()


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one Spark job per item concurrently so that small jobs can share the cluster.

    The jobs inherit the caller's scratch scope and job group, so canceling the group also cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in submission order."""
    return map_concurrently(spark, lambda job: job(), jobs)
