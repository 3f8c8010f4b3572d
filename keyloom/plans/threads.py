"""Submit independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT = 8


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_concurrent: int = MAX_CONCURRENT,
) -> list[Result]:
    """Run all ``actions`` to completion and return their results, or raise the first error in submission order.

    Concurrent jobs can use the executor slots left idle while another job's last tasks finish. Worker threads inherit
    job groups and tags.
    """
    actions = list(actions)
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(max_concurrent) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
