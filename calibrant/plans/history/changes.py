"""Detect record changes between snapshot loads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibrant.functions.times import format_seconds
from calibrant.operators.joins import lookup_join
from calibrant.operators.shaping import (
    alias_columns,
    explode_variants,
    union_with_label,
)
from calibrant.operators.snapshots import (
    INGESTED_AT_COLUMN,
    get_current_rows,
    any_column_differs,
    list_loads,
    detect_row_changes,
    value_columns,
)
from calibrant.plans.models.certificates import filter_accepted

# Event columns that should be immutable. Notification flags are excluded because they are expected to change.
AUDIT_TRAIL_COLUMNS = ("id_orden", "id_estado", "id_usuario", "created_at", "motivo")
# Order columns that the audit depends on, keyed by the name of their change flag.
AUDITED_COLUMNS = {
    "instrument_changed": "id_instrumento_cliente",
    "entry_note_changed": "remito_in",
    "onsite_changed": "calibracion_in_situ",
    "calibration_time_changed": "fecha_calibracion",
}


def build_scd2_history(log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of a snapshot log.

    ``valid_to`` is exclusive. A record's absence from a load does not close its current version.
    """
    value_cols = value_columns(log)
    version_window = Window.partitionBy("id").orderBy(INGESTED_AT_COLUMN)
    return detect_row_changes(log, value_cols).select(
        "id",
        F.row_number().over(version_window).alias("version_no"),
        F.col(INGESTED_AT_COLUMN).alias("valid_from"),
        F.lead(INGESTED_AT_COLUMN).over(version_window).alias("valid_to"),
        *value_cols,
    )


def audit_trail_edits(event_log: DataFrame) -> DataFrame:
    """Return one row per event, load and column that changed since the previous load containing the event."""

    def format_value(value: Column, name: str) -> Column:
        return (
            format_seconds(value.cast("timestamp_ntz"))
            if name == "created_at"
            else value.cast("string")
        )

    comparisons = {
        name: {
            "old_value": format_value(F.col("previous")[name], name),
            "new_value": format_value(F.col(name), name),
            "is_edited": any_column_differs("previous", name),
        }
        for name in AUDIT_TRAIL_COLUMNS
    }
    return (
        detect_row_changes(event_log, AUDIT_TRAIL_COLUMNS)
        .filter(F.col("previous").isNotNull())
        .select(
            "id",
            F.col(INGESTED_AT_COLUMN).alias("loaded_at"),
            explode_variants("column_name", comparisons),
        )
        .filter("is_edited")
        .drop("is_edited")
    )


def edits_after_approval(order_log: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return one row per order and load where an audited column changed and the previous version was approved."""
    edits = (
        detect_row_changes(order_log, [*AUDITED_COLUMNS.values(), "fecha_aprobado"])
        .filter(
            F.col("previous.fecha_aprobado").isNotNull()
            & any_column_differs("previous", *AUDITED_COLUMNS.values())
        )
        .select(
            F.col("id").cast("string").alias("order_id"),
            F.col(INGESTED_AT_COLUMN).alias("loaded_at"),
            F.col("previous.fecha_aprobado").cast("timestamp_ntz").alias("approved_at"),
            *alias_columns(
                {
                    flag: any_column_differs("previous", column)
                    for flag, column in AUDITED_COLUMNS.items()
                }
            ),
        )
    )
    file_counts = (
        filter_accepted(parsed)
        .groupBy("order_id")
        .agg(F.count("*").alias("accepted_files"))
    )
    return edits.join(file_counts, "order_id", "left").fillna({"accepted_files": 0})


def deleted_at_source(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ids that are missing from the latest load of their snapshot log."""
    last_seen = union_with_label(
        "table_name",
        {
            name: get_current_rows(log).select("id", INGESTED_AT_COLUMN)
            for name, log in logs.items()
        },
    )
    earlier_loads = list_loads(logs).filter(F.col("later_loads") > 0)
    return lookup_join(
        last_seen, earlier_loads, ["table_name", INGESTED_AT_COLUMN], "inner"
    ).select(
        "table_name",
        "id",
        F.col(INGESTED_AT_COLUMN).alias("last_seen"),
        F.col("next_load").alias("missing_since"),
        F.col("later_loads").alias("loads_missed"),
    )
