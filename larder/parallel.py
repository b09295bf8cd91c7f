"""Submit independent Spark actions concurrently, so that small ones don't leave a cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def background(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Result]], Future[Result]]]:
    """Yield a function that submits an action under the caller's job group and scheduler pool.

    On exit, wait for all actions to finish, then raise the first error in submission order, if any.
    """
    futures = []

    def submit(action: Callable[[], Result]) -> Future[Result]:
        futures.append(pool.submit(inheritable_thread_target(spark)(action)))
        return futures[-1]

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield submit
    for future in futures:
        future.result()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently. All calls finish before this returns or raises."""
    with background(spark) as submit:
        futures = [submit(partial(action, item)) for item in items]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
