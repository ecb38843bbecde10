"""Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def run_in_parallel(
    spark: SparkSession, func: Callable, items: Collection
) -> Iterator[list[Future]]:
    """Submit `func` for each item of a small collection, yield the futures and wait for all on exit."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]


def parallel_map(spark: SparkSession, func: Callable, items: Collection) -> list:
    with run_in_parallel(spark, func, items) as futures:
        return [future.result() for future in futures]
