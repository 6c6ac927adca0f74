"""Concurrent submission of independent Spark jobs, so that a small job does not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession,
    items: Iterable[Item],
    action: Callable[[Item], Result],
    after: Callable[[Item], Iterable[Item]] = lambda _: (),
) -> dict[Item, Result]:
    """Run `action(item)` concurrently for all items in the caller's job group, and return the results keyed by item.

    Each item waits for the dependencies from `after(item)` that are also in `items`, and is skipped if any fails.
    Running actions complete before an exception is raised.
    """
    items = list(items)
    dependencies = {
        item: [dependency for dependency in after(item) if dependency in items]
        for item in items
    }
    futures: dict[Item, Future] = {}

    def run(item: Item) -> Result:
        for dependency in dependencies[item]:
            futures[dependency].result()
        return action(item)

    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        for item in TopologicalSorter(dependencies).static_order():
            futures[item] = pool.submit(inheritable_thread_target(spark)(run), item)
    return {item: futures[item].result() for item in items}


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in argument order."""
    return list(
        parallel_map(
            spark, range(len(actions)), lambda index: actions[index]()
        ).values()
    )
