"""Concurrent submission of independent Spark jobs, so that small jobs can share the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Call `action` on each item in a thread pool and return the results in input order.

    All calls finish before the first exception, if any, is raised. Spark jobs inherit the
    caller's job group, tags and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
