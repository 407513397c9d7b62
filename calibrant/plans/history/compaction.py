"""Run-length encode and decode logs of full snapshots."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.functions.times import instant
from calibrant.operators.joins import lookup_join
from calibrant.operators.snapshots import INGESTED_AT_COLUMN, list_loads, value_columns


class CompactLog(NamedTuple):
    """A run-length encoded snapshot log.

    ``runs`` has one row per run of consecutive loads in which a record is present and unchanged.
    ``loads`` maps each load timestamp to its sequence number.
    """

    runs: DataFrame
    loads: DataFrame


def compact_log(log: DataFrame) -> CompactLog:
    """Collect the distinct loads containing each distinct row and split them into consecutive runs (gaps and islands)."""
    value_cols = value_columns(log)
    loads = list_loads({"log": log}).select(INGESTED_AT_COLUMN, "load_no")
    seen_in = F.sort_array(F.collect_set(F.struct(*loads.columns))).alias("seen_in")

    def find_run_boundaries(offset: int) -> Column:
        """Return the loads that start a run (``offset=-1``) or end one (``offset=1``)."""
        return F.filter(
            "seen_in",
            lambda load, i: ~F.get("seen_in", i + offset).load_no.eqNullSafe(
                load.load_no + offset
            ),
        )

    runs = (
        lookup_join(log, loads, INGESTED_AT_COLUMN)
        .groupBy("id", *value_cols)
        .agg(seen_in)
        .select(
            "*",
            F.inline(
                F.arrays_zip(
                    find_run_boundaries(-1).alias("opening"),
                    find_run_boundaries(1).alias("closing"),
                )
            ),
        )
        .select(
            "id",
            F.col("opening")[INGESTED_AT_COLUMN].alias("first_load"),
            F.col("closing")[INGESTED_AT_COLUMN].alias("last_load"),
            (F.col("closing.load_no") - F.col("opening.load_no") + 1)
            .cast("long")
            .alias("load_count"),
            *value_cols,
        )
    )
    return CompactLog(runs, loads)


def restore_log(compacted: CompactLog) -> DataFrame:
    """Expand a compacted log into the distinct rows of the original log."""
    numbered_runs = lookup_join(
        compacted.runs, compacted.loads.toDF("first_load", "_first"), "first_load"
    )
    load_numbers = F.sequence(
        "_first", (F.col("_first") + F.col("load_count") - 1).cast("int")
    )
    restored = lookup_join(
        numbered_runs.withColumn("load_no", F.explode(load_numbers)),
        compacted.loads,
        "load_no",
    )
    return restored.drop("first_load", "last_load", "load_count", "_first", "load_no")


def restore_load(compacted: CompactLog, loaded_at: datetime) -> DataFrame:
    """Restore the snapshot ingested at ``loaded_at`` without expanding the other loads."""
    load_timestamp = (
        compacted.loads.filter(F.col(INGESTED_AT_COLUMN) == instant(loaded_at))
        .select(INGESTED_AT_COLUMN)
        .scalar()
    )
    active_runs = compacted.runs.withColumn(INGESTED_AT_COLUMN, load_timestamp).filter(
        F.col(INGESTED_AT_COLUMN).between(F.col("first_load"), F.col("last_load"))
    )
    return active_runs.drop("first_load", "last_load", "load_count")
