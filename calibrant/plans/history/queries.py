"""History reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from calibrant.plans.history import changes
from calibrant.plans.history.compaction import CompactLog, compact_log, restore_log
from calibrant.plans.models.catalog import Lab
from calibrant.sources.schemas import INSTRUMENTS, ORDERS, STATE_CHANGES
from calibrant.sources.warehouse import INTERMEDIATE, Warehouse, open_workspace


def order_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 order history: every version of each order with its validity period."""
    history = changes.build_scd2_history(Lab.open(spark, data_dir)[ORDERS])
    return open_workspace(spark, data_dir, target).replace_table(
        INTERMEDIATE, "order_history", history
    )


def audit_trail_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that were modified after being recorded, with their old and new values."""
    return changes.audit_trail_edits(Lab.open(spark, data_dir)[STATE_CHANGES])


def edits_after_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose audited fields changed after approval, with the number of affected certificates."""
    lab = Lab.open(spark, data_dir)
    return changes.edits_after_approval(lab[ORDERS], lab["stg_pdf__parsed"])


def deleted_at_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records deleted from the source database that still appear in the current-state views."""
    return changes.deleted_at_source(Lab.open(spark, data_dir).logs())


def compact_snapshot_log(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = INSTRUMENTS,
) -> DataFrame:
    """Write a snapshot log as run-length encoded rows and a load index, from which any load can be restored."""
    return _write_compacted_log(open_workspace(spark, data_dir, target), table).runs


def restore_snapshot_log(
    spark: SparkSession, data_dir: str, table: str = INSTRUMENTS
) -> DataFrame:
    """Compact and restore a log, so it can be checked for lost loads before the original is retired."""
    return restore_log(_write_compacted_log(open_workspace(spark, data_dir), table))


def _write_compacted_log(warehouse: Warehouse, table: str) -> CompactLog:
    compacted = compact_log(warehouse[table])
    loads = warehouse.replace_table(INTERMEDIATE, f"{table}_loads", compacted.loads)
    return CompactLog(
        warehouse.replace_table(INTERMEDIATE, f"{table}_runs", compacted.runs), loads
    )
