"""Concurrent execution of a job's independent writes."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    All actions finish before the first error, if any, is raised. They inherit the caller's job group
    and tags, which can be used to cancel them.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
