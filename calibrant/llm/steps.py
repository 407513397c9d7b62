"""Materialize the results of expensive steps and clean up their shuffle files."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from calibrant.storage import materialize, temporary_steps

Materializer = Callable[..., DataFrame]

STEP_SETTINGS = {
    # Shuffle files are unused once a step is materialized; Spark would otherwise keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use sort aggregation when the input is already ordered by the grouping keys, avoiding another sort.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Parquet starts a dictionary for each column of each file, then re-encodes the values if cardinality is high.
NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def store(rows: DataFrame, mostly_distinct: bool = False) -> DataFrame:
    """Materialize ``rows`` to shared storage so they survive executor loss, and read them back."""
    with _temporary_conf(rows.sparkSession, STEP_SETTINGS):
        return materialize(rows, **(NO_DICTIONARY_ENCODING if mostly_distinct else {}))


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by ``build_df`` and delete its intermediate results."""
    with outcomes() as store_result:
        return store_result(build_df())


@contextmanager
def outcomes() -> Iterator[Materializer]:
    """Yield a ``store`` function whose results outlive the block. Other steps stored in it are deleted on exit."""
    outer_context = copy_context()
    with temporary_steps():
        yield partial(outer_context.run, store)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
