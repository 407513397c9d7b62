"""Snapshot logs: tables to which every load appends a full, timestamped snapshot of a source table.

Log rows with the same ``id`` and ``_ingested_at`` are exact duplicates.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from calibrant.functions.times import in_utc, instant, truncate_to_seconds
from calibrant.operators.joins import (
    Keys,
    key_list,
    lookup_join,
    prefilter_lookup_table,
)
from calibrant.operators.shaping import alias_columns, union_with_label
from calibrant.storage import materialize

INGESTED_AT_COLUMN = "_ingested_at"
FIRST_INGESTED_AT_COLUMN = "first_ingested_at"


def stamp_snapshot(source_df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Add the ingestion timestamp, truncate timestamps to seconds and uppercase the column names."""

    def normalize_column(field: StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, TimestampType):
            value = truncate_to_seconds(in_utc(value))
        elif isinstance(field.dataType, TimestampNTZType):
            value = truncate_to_seconds(value)
        return value.alias(field.name.upper(), metadata={})

    load_time = instant(ingested_at.replace(microsecond=0)).alias(
        INGESTED_AT_COLUMN.upper()
    )
    return source_df.select(*map(normalize_column, source_df.schema), load_time)


def value_columns(log: DataFrame) -> list[str]:
    """Return the log's column names, excluding the id and the ingestion timestamp."""
    return [
        name for name in log.columns if name.lower() not in ("id", INGESTED_AT_COLUMN)
    ]


def split_latest_load(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a log into earlier loads and the latest load. The latest timestamp is collected once, eagerly."""
    latest_load_time = F.lit(
        log.agg(F.max(INGESTED_AT_COLUMN).cast("string")).first()[0]
    ).cast("timestamp_ntz")
    return log.filter(F.col(INGESTED_AT_COLUMN) < latest_load_time), log.filter(
        F.col(INGESTED_AT_COLUMN) == latest_load_time
    )


def latest_per_key(
    df: DataFrame,
    key: Keys = "id",
    order: Keys = INGESTED_AT_COLUMN,
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order``, preserving any nulls in that row.

    Additional ``order`` columns break ties. ``aggregates`` are computed over all rows of the key in the
    same pass; if given, key columns come first in the output and aggregates last. Spark keeps one row
    per key in each task before the shuffle, so a heavily duplicated key costs no more than others.
    """
    if aggregates:
        # Window aggregates would shuffle every duplicate. In a struct, a null order value sorts first instead of being ignored.
        latest = F.max_by(
            F.struct(df.drop(*key_list(key)).columns), F.struct(*key_list(order))
        )
        per_key = df.groupBy(*key_list(key)).agg(
            latest.alias("_latest"), *alias_columns(aggregates)
        )
        return per_key.select(*key_list(key), "_latest.*", *aggregates)
    latest_first_window = Window.partitionBy(*key_list(key)).orderBy(
        *map(F.desc, key_list(order))
    )
    return (
        df.withColumn("_rank", F.row_number().over(latest_first_window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def get_current_rows(log: DataFrame, with_first_stamp: bool = False) -> DataFrame:
    """Return the latest row per id, optionally with its first ingestion timestamp. Null ids form one group.

    A table without an ingestion timestamp column is returned unchanged.
    """
    aggregates = (
        {FIRST_INGESTED_AT_COLUMN: F.min(INGESTED_AT_COLUMN)}
        if with_first_stamp
        else {}
    )
    return (
        latest_per_key(log, **aggregates)
        if INGESTED_AT_COLUMN in map(str.lower, log.columns)
        else log
    )


def detect_row_changes(
    log: DataFrame, columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Return the rows where an id first appears or its ``columns`` change, with the ``previous`` values.

    ``previous`` is a struct, null on first appearance. Before the shuffle, identical rows are collapsed
    into one with a set of ingestion timestamps, at most one per load. Only ids that changed are exploded
    back to one row per load. ``num_partitions`` overrides Spark's choice of parallelism for the comparison.
    """
    id_window = Window.partitionBy("id")
    versions = log.groupBy("id", *columns).agg(
        F.collect_set(INGESTED_AT_COLUMN).alias("_stamps")
    )
    if num_partitions:
        versions = versions.repartition(num_partitions, "id")
    load_times = F.when(F.count("*").over(id_window) > 1, F.col("_stamps")).otherwise(
        F.array(F.array_min("_stamps"))
    )
    return (
        versions.withColumn("_stamps", load_times)
        .select("id", F.explode("_stamps").alias(INGESTED_AT_COLUMN), *columns)
        .withColumn(
            "previous",
            F.lag(F.struct(*columns)).over(id_window.orderBy(INGESTED_AT_COLUMN)),
        )
        .filter(F.col("previous").isNull() | any_column_differs("previous", *columns))
    )


def any_column_differs(struct_col: str, *columns: str) -> Column:
    """Check whether any column differs from the same-named field of ``struct_col``, using null-safe equality."""
    return F.struct(*columns) != F.struct(
        *(F.col(struct_col)[name].alias(name) for name in columns)
    )


def list_loads(logs: Mapping[str, DataFrame]) -> DataFrame:
    """List the loads per ``table_name`` with ``load_no``, previous and next timestamps, and ``later_loads``.

    The distinct timestamps are materialized first, so that Spark knows how few there are and can join
    them to a log without shuffling the log.
    """
    table_window = Window.partitionBy("table_name")
    load_window = table_window.orderBy(INGESTED_AT_COLUMN)
    loads = union_with_label(
        "table_name",
        {name: log.select(INGESTED_AT_COLUMN).distinct() for name, log in logs.items()},
    )
    return materialize(loads).select(
        "*",
        F.row_number().over(load_window).alias("load_no"),
        F.lag(INGESTED_AT_COLUMN).over(load_window).alias("previous_load"),
        F.lead(INGESTED_AT_COLUMN).over(load_window).alias("next_load"),
        (F.count("*").over(table_window) - F.row_number().over(load_window)).alias(
            "later_loads"
        ),
    )


def with_stored_row(df: DataFrame, stored_df: DataFrame, key: Keys) -> DataFrame:
    """Add a ``stored`` struct holding the ``stored_df`` row with the same key, or null if there is none."""
    lookup_df = prefilter_lookup_table(stored_df, df, key).select(
        *key_list(key), F.struct("*").alias("stored")
    )
    return lookup_join(df, lookup_df, key)


def classify_changes(before_df: DataFrame, after_df: DataFrame, key: Keys) -> DataFrame:
    """Label each row of ``after_df`` with its ``change_kind``: inserted, updated or unchanged."""
    change_kind = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(any_column_differs("stored", *after_df.columns), "updated")
        .otherwise("unchanged")
    )
    return with_stored_row(after_df, before_df, key).select(
        *after_df.columns, change_kind.alias("change_kind")
    )
