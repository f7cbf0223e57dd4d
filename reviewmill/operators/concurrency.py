"""Submit independent Spark jobs concurrently to improve cluster utilisation."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_concurrent_jobs: ContextVar[int] = ContextVar("jobs_at_once", default=1)


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Threads inherit the caller's job group and scratch scope.
    """
    items = list(items)

    def run_item(item: Item) -> Result:
        _concurrent_jobs.set(_concurrent_jobs.get() * min(max_workers, len(items)))
        return func(item)

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_item), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in order."""
    return parallel_map(spark, lambda job: job(), jobs)


def jobs_at_once() -> int:
    """Return the number of threads submitting jobs concurrently, including this one."""
    return _concurrent_jobs.get()


def get_available_cores(spark: SparkSession) -> int:
    """Return the number of cores available to this thread's jobs.

    Allows up to twice an even share, because other threads may be idle or finish early.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(cores, ceil(2 * cores / _concurrent_jobs.get()))
