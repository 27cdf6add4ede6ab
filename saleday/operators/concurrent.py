"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run the actions in a thread pool and return their results in input order.

    Running small jobs sequentially underutilises the cluster. The threads inherit the
    caller's scratch scope and job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        wrapped_actions = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
