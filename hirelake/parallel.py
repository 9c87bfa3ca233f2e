"""Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run all actions to completion, then return their results or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        # Each thread inherits the caller's job group, so cancelling the caller cancels it too.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
