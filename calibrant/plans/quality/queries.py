"""Data quality reports over a data directory."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from calibrant.operators import checks
from calibrant.operators.shaping import union_with_label
from calibrant.operators.snapshots import INGESTED_AT_COLUMN
from calibrant.plans.models.catalog import Lab
from calibrant.plans.quality import logs
from calibrant.sources.schemas import (
    BRANDS,
    INSTRUMENT_MODELS,
    INSTRUMENTS,
    LOG_SCHEMAS,
    ORDERS,
    STATE_CHANGES,
)
from calibrant.sources.warehouse import ANALYTICS, open_workspace

# The logs that must be loaded daily.
MONITORED_LOGS = (ORDERS, STATE_CHANGES)
# Fixed check times on three consecutive nights, so that runs using the default are reproducible.
FRESHNESS_CHECK_TIMES = (
    datetime(2026, 6, 2),
    datetime(2026, 6, 3, 0, 1),
    datetime(2026, 6, 4, 0, 1),
)
# The columns that must be non-null for a record to be audited.
REQUIRED_COLUMNS = {
    ORDERS: ("id_instrumento_cliente",),
    STATE_CHANGES: ("id_orden", "id_estado", "id_usuario", "created_at"),
    INSTRUMENTS: ("id_cliente", "id_modelo", "nro_serie"),
}
# Maps each foreign key column to its (child, parent) logs.
FOREIGN_KEYS = {
    "id_orden": (STATE_CHANGES, ORDERS),
    "id_instrumento_cliente": (ORDERS, INSTRUMENTS),
    "id_modelo": (INSTRUMENTS, INSTRUMENT_MODELS),
    "id_marca": (INSTRUMENT_MODELS, BRANDS),
}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every id that is null, duplicated in its log or duplicated within one load, with its row count."""
    return union_with_label(
        "table_name",
        {
            name: logs.failing_ids(log)
            for name, log in Lab.open(spark, data_dir).logs().items()
        },
    )


def check_sources(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report pass or fail for each id check on each log, and write the failing keys to the ``failing_ids`` table."""
    failing_keys = open_workspace(spark, data_dir, target).replace_table(
        ANALYTICS, "failing_ids", check_unique(spark, data_dir)
    )
    return logs.summarize_id_checks(failing_keys, list(LOG_SCHEMAS))


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    clocks: Sequence[datetime] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Check the age of the latest load of orders and state changes: warn after 48 hours, error after 72."""
    lab = Lab.open(spark, data_dir)
    return union_with_label(
        "table_name",
        {
            name: checks.check_freshness(lab[name], INGESTED_AT_COLUMN, clocks)
            for name in MONITORED_LOGS
        },
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current records with nulls in columns required by the audit."""
    read_current_rows = partial(Lab.open(spark, data_dir).current, keep_stamps=True)
    missing_values = {
        name: logs.find_missing_values(read_current_rows(name), columns)
        for name, columns in REQUIRED_COLUMNS.items()
    }
    return union_with_label("table_name", missing_values)


def check_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every load to help detect missed days, incomplete loads and duplicate rows."""
    return logs.profile_load_volumes(Lab.open(spark, data_dir).logs())


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and dangling foreign keys between events, orders, instruments, models and brands."""
    read_current_rows = partial(Lab.open(spark, data_dir).current, keep_stamps=True)
    results = {
        name: logs.check_referential_integrity(
            read_current_rows(child), name, read_current_rows(parent)
        )
        for name, (child, parent) in FOREIGN_KEYS.items()
    }
    return union_with_label("link_column", results)
