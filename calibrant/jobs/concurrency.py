"""Helpers for running Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import Executor, Future

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit(
    pool: Executor, spark: SparkSession, func: Callable, *args: object
) -> Future:
    """Run ``func`` in a thread that inherits a copy of the caller's job group and tags."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)


def collect_results(futures: Mapping[str, Future], error_prefix: str) -> dict:
    """Return each future's result by name. If any failed, raise the distinct errors as an ``ExceptionGroup``."""
    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if errors:
        raise ExceptionGroup(
            f"{error_prefix}: {', '.join(errors)}", list(dict.fromkeys(errors.values()))
        )
    return {name: future.result() for name, future in futures.items()}
