"""Helpers for configuring a SparkSession and running concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Items and refunds are bucketed by order_id but joined on order_id and order_item_id. By default
# Spark shuffles both sides unless the bucket key covers every join key. Do not set this
# session-wide: it would also let Spark ignore the salt when partitioning a salted join.
PARTIAL_KEY_COPARTITION_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}

_MAX_CONCURRENT_JOBS = 8


def session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """Return a session builder with the recommended config, which does not affect results."""
    recommended_conf = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.appName(app_name).config(map=recommended_conf)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session config. Only actions run inside the block are affected."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs use cores that large ones leave idle.

    Results are returned in input order. A failure is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
