"""Helpers for creating Spark sessions and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only. Results do not depend on these settings, the session time zone or ANSI mode.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep one sketch per feature and month in memory. By default, tasks fall back to sorting beyond 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Models and micro-batches in the same run reuse much of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

CONCURRENT_ACTIONS = 5


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("millrace").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> SparkSession:
    """Create a session that inherits the config of `spark` and overrides `settings` without affecting other jobs."""
    session = spark.newSession()
    runtime_overrides = spark.conf.getAll.items() - session.conf.getAll.items()
    # Application-level settings also appear in the session config, but cannot be set per session.
    inherited = {
        name: value
        for name, value in runtime_overrides
        if _is_session_setting(spark, name)
    }
    for name, value in {**inherited, **settings}.items():
        session.conf.set(name, value)
    return session


def _is_session_setting(spark: SparkSession, name: str) -> bool:
    return (
        spark.conf.isModifiable(name)
        or name.startswith("spark.millrace.")
        or not name.startswith("spark.")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, used as a proxy for cluster size."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to every item in a thread pool, so that one small table does not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
