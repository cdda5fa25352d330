"""Concurrent execution of independent Spark jobs to improve cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel[T](
    spark: SparkSession, funcs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the callables in a thread pool and return their results in order.

    Each inherits the caller's workspace and job group, so it can be cancelled with that group.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
    return [future.result() for future in futures]
