"""Run independent Spark jobs concurrently to make use of idle cores."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[_Item], _Result],
    items: Iterable[_Item],
    max_workers: int = 3,
) -> Iterator[_Result]:
    """Apply `func` to each item concurrently, wait for all, and return results in input order.

    Exceptions are raised when iteration reaches the failed result. Jobs inherit the caller's job
    group and tags.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return (future.result() for future in futures)
