"""Run independent Spark actions concurrently so that small stages do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Apply ``action`` to all ``items`` in a thread pool, under the caller's job group.

    Results are yielded in input order, and an exception is raised when iteration reaches the failed item.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        for future in futures:
            yield future.result()
