"""Null, uniqueness, load volume and referential integrity checks for snapshot logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calibrant.functions.bitmaps import bitmap_bit_mask, bitmap_word_index
from calibrant.functions.numbers import sum_where, total
from calibrant.functions.times import elapsed_hours
from calibrant.operators.checks import check_not_null, count_keys
from calibrant.operators.joins import attach_parameters
from calibrant.operators.shaping import single_row_df, union_with_label
from calibrant.operators.snapshots import INGESTED_AT_COLUMN, get_current_rows

ID_NOT_NULL, ID_UNIQUE, ID_UNIQUE_PER_LOAD = ID_CHECKS = (
    "id_not_null",
    "id_unique",
    "id_unique_per_load",
)


def failing_ids(log: DataFrame) -> DataFrame:
    """Return each key that fails an id check, with its row count.

    A log of full snapshots fails ``id_unique`` from its second load onward; ``id_unique_per_load`` is
    the check that detects a faulty load. All three checks share one scan and one shuffle.
    """
    key_counts = count_keys(
        log, {ID_UNIQUE: "id", ID_UNIQUE_PER_LOAD: ["id", INGESTED_AT_COLUMN]}
    )
    is_null_id = F.col("id").isNull()
    is_failure = F.when(is_null_id, F.col("key_name") == ID_UNIQUE_PER_LOAD).otherwise(
        F.col("row_count") > 1
    )
    check_name = (
        F.when(is_null_id, ID_NOT_NULL).otherwise(F.col("key_name")).alias("check_name")
    )
    return key_counts.filter(is_failure).select(
        check_name, "id", F.col(INGESTED_AT_COLUMN).alias("loaded_at"), "row_count"
    )


def summarize_id_checks(
    failing_keys: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Return one row per table and check, including checks that passed.

    ``failing_keys`` is the union of the ``failing_ids`` results, labeled by ``table_name``.
    """
    failure_count = F.when(
        F.col("check_name") == ID_NOT_NULL, F.col("row_count")
    ).otherwise(1)
    totals = failing_keys.groupBy("table_name", "check_name").agg(
        F.sum(failure_count).alias("failures"), F.sum("row_count").alias("failing_rows")
    )
    return (
        single_row_df(failing_keys.sparkSession)
        .withColumn("table_name", F.explode(F.lit(list(table_names))))
        .withColumn("check_name", F.explode(F.lit(list(ID_CHECKS))))
        .join(totals, ["table_name", "check_name"], "left")
        .fillna(0)
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    )


def find_missing_values(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report which of ``columns`` are null in the latest row for each id."""
    return check_not_null(get_current_rows(log), columns).select(
        "id", "column_name", F.col(INGESTED_AT_COLUMN).alias("loaded_at")
    )


def profile_load_volumes(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each load's row and id counts, and the number of ids added and dropped since the previous load.

    Ids are packed into bitmap words. Each word is intersected with the same word from the last load that
    contained it, which avoids joining loads. The overlap counts only if that load is the table's previous one.
    """
    group_keys = [bitmap_word_index(F.col("id")).alias("word"), INGESTED_AT_COLUMN]
    aggregates = [
        F.bit_or(bitmap_bit_mask(F.col("id"))).alias("bits"),
        F.count("*").alias("rows"),
    ]
    bitmaps = union_with_label(
        "table_name",
        {name: log.groupBy(*group_keys).agg(*aggregates) for name, log in logs.items()},
    )
    previous_bitmap = F.lag(F.struct(INGESTED_AT_COLUMN, "bits")).over(
        Window.partitionBy("table_name", "word").orderBy(INGESTED_AT_COLUMN)
    )
    overlap_counts = (
        bitmaps.withColumn("earlier", previous_bitmap)
        .groupBy(
            "table_name",
            INGESTED_AT_COLUMN,
            F.col("earlier")[INGESTED_AT_COLUMN].alias("last_seen"),
        )
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.bit_count("bits")).alias("ids"),
            F.sum(F.bit_count(F.col("bits").bitwiseAND(F.col("earlier.bits")))).alias(
                "shared"
            ),
        )
    )
    load_stats = overlap_counts.groupBy(
        "table_name", F.col(INGESTED_AT_COLUMN).alias("loaded_at")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("ids").alias("id_count"),
        F.max(F.struct("last_seen", "shared")).alias("most_recent"),
    )
    load_window = Window.partitionBy("table_name").orderBy("loaded_at")
    previous_loaded_at = F.lag("loaded_at").over(load_window)
    retained_id_count = F.when(
        F.col("most_recent.last_seen") == previous_loaded_at,
        F.col("most_recent.shared"),
    ).otherwise(0)
    return load_stats.withColumns(
        {
            "ids_added": F.col("id_count") - retained_id_count,
            "ids_dropped": F.lag("id_count", 1, 0).over(load_window)
            - retained_id_count,
            "hours_since_previous": elapsed_hours(
                previous_loaded_at, F.col("loaded_at")
            ),
        }
    ).drop("most_recent")


def check_referential_integrity(
    child_log: DataFrame, foreign_key: str, parent_log: DataFrame
) -> DataFrame:
    """Return one row counting the current rows whose ``foreign_key`` is null, dangling or references a deleted id."""
    reference_counts = (
        get_current_rows(child_log).groupBy(F.col(foreign_key).alias("target")).count()
    )
    parent_keys = parent_log.groupBy(F.col("id").alias("target")).agg(
        F.max(INGESTED_AT_COLUMN).alias("last_seen")
    )
    latest_load = parent_log.agg(F.max(INGESTED_AT_COLUMN).alias("newest_load"))
    is_dangling = F.col("target").isNotNull() & F.col("last_seen").isNull()
    return attach_parameters(
        reference_counts.join(parent_keys, "target", "left"), latest_load
    ).agg(
        total("count").alias("child_rows"),
        sum_where("count", F.col("target").isNull()).alias("null_rows"),
        sum_where("count", is_dangling).alias("dangling_rows"),
        F.count_if(is_dangling).alias("dangling_keys"),
        sum_where("count", F.col("last_seen") < F.col("newest_load")).alias(
            "deleted_target_rows"
        ),
    )
