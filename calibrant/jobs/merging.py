"""Incremental merges that write only the changes in each batch. Reapplying a batch is a no-op."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.operators.joins import filter_pending, restrict_to_batch
from calibrant.operators.shaping import union_all
from calibrant.operators.snapshots import (
    FIRST_INGESTED_AT_COLUMN,
    INGESTED_AT_COLUMN,
    get_current_rows,
    any_column_differs,
    with_stored_row,
)
from calibrant.plans.models.lasting_views import LOG_VIEWS, build_log_view_definition
from calibrant.plans.models.milestones import int_orders_pivoted
from calibrant.plans.models.records import stage_state_changes
from calibrant.sources.names import replace_view
from calibrant.sources.tables import SnapshotLog, Table, UnmergedLoads
from calibrant.sources.warehouse import (
    ANALYTICS,
    CURRENT,
    INTERMEDIATE,
    STAGING,
    Warehouse,
    catalog_name,
    source_address,
)
from calibrant.storage import materialize

# The only columns that an order summary may depend on.
EVENT_COLUMNS = ("state_change_id", "order_id", "state_id", "user_id", "changed_at")
REGISTER_KEY = ("pdf_filename", "rule_name")
REGISTER_SCHEMA = """
    pdf_filename string, rule_name string, order_id string, status string, found_in string, changed_in string"""


def merge_new_loads(target: Warehouse, log_name: str) -> None:
    """Update a log's current-state table, reading only the unmerged loads.

    A log stored entirely outside the warehouse is skipped until the warehouse receives its first load.
    """
    merged = target.merged(log_name)
    if not (
        target.log(log_name).deliveries()
        and (unmerged := UnmergedLoads(target.log(log_name), merged))
    ):
        return
    # Each load is a full snapshot that updates nearly every row, so an overwrite is cheaper than an upsert.
    existing_dfs = [merged.read()] if merged.exists() else []
    combined = union_all(
        [
            *existing_dfs,
            unmerged.read().withColumn(
                FIRST_INGESTED_AT_COLUMN, F.col(INGESTED_AT_COLUMN)
            ),
        ]
    )
    latest_row = F.max_by(
        F.struct(*combined.drop("id", FIRST_INGESTED_AT_COLUMN).columns),
        INGESTED_AT_COLUMN,
    ).alias("newest")
    latest_by_id = combined.groupBy("id").agg(
        latest_row, F.min(FIRST_INGESTED_AT_COLUMN).alias(FIRST_INGESTED_AT_COLUMN)
    )
    merged.replace(latest_by_id.select("id", "newest.*", FIRST_INGESTED_AT_COLUMN))
    unmerged.mark_merged()
    target.follow((CURRENT, log_name))
    if log_name in LOG_VIEWS and target.has_named(source_address(log_name)):
        # Recreate the published view, which still points to the superseded directory.
        view_name, query = build_log_view_definition(target, log_name)
        replace_view(target.spark, catalog_name((STAGING, view_name)), query)


def merge_current_state(batch: DataFrame, current: Table) -> None:
    """Upsert raw log rows, keeping the entire latest row and the earliest ingestion timestamp for each id.

    Batches may arrive out of order. Rows with a null id are dropped.
    """
    incoming = get_current_rows(
        batch.filter(F.col("id").isNotNull()), with_first_stamp=True
    )
    if not current.exists():
        current.append(incoming)
        return
    value_columns = [name for name in batch.columns if name not in current.key]
    stored = F.col("stored")
    is_newer = stored.isNull() | (
        F.col(INGESTED_AT_COLUMN) > stored[INGESTED_AT_COLUMN]
    )
    current.upsert(
        with_stored_row(incoming, current.read(), current.key)
        .filter(
            is_newer
            | (F.col(FIRST_INGESTED_AT_COLUMN) < stored[FIRST_INGESTED_AT_COLUMN])
        )
        .select(
            *current.key,
            *(
                F.when(is_newer, F.col(name)).otherwise(stored[name]).alias(name)
                for name in value_columns
            ),
            F.least(FIRST_INGESTED_AT_COLUMN, stored[FIRST_INGESTED_AT_COLUMN]).alias(
                FIRST_INGESTED_AT_COLUMN
            ),
        )
    )


def get_newer_rows(
    incoming: DataFrame, current: Table, timestamp_column: str = INGESTED_AT_COLUMN
) -> DataFrame:
    """Filter incoming rows (one per key) to new or newer ones, each with the ``stored`` row it replaces."""
    joined = with_stored_row(incoming, current.read(), current.key)
    return joined.filter(
        F.col("stored").isNull()
        | (F.col(timestamp_column) > F.col("stored")[timestamp_column])
    )


class OrderSummaries:
    """Incrementally maintains a ``table`` with one row per order from raw state changes.

    ``summarize`` returns at most one row per order from the current events. Two supporting tables
    hold the latest version of each event and the orders whose summary is stale.
    """

    def __init__(
        self,
        target: Warehouse,
        name: str,
        summarize: Callable[[DataFrame], DataFrame],
        schema: str | None = None,
    ):
        self.table = target.table(ANALYTICS, name, ["order_id"], schema)
        self.events = target.table(INTERMEDIATE, f"{name}_events", ["state_change_id"])
        self._stale = target.table(
            INTERMEDIATE, f"{name}_stale_orders", schema="order_id string"
        )
        self._summarize = summarize

    def apply(self, batch: DataFrame, may_be_late: bool = False) -> None:
        """Merge a batch and recompute only the affected orders.

        Orders are marked stale before their events change and cleared only after being recomputed,
        so the next run completes any work left by an interrupted one.

        Unchanged events are rewritten only if ``may_be_late`` is set: their newer ingestion timestamp
        is then needed to reject older versions that arrive late.
        """
        incoming = stage_state_changes(
            get_current_rows(batch), INGESTED_AT_COLUMN
        ).select(*EVENT_COLUMNS, INGESTED_AT_COLUMN)
        if self.events.exists():
            updates = get_newer_rows(incoming, self.events)
            self._change_events(
                materialize(
                    updates if may_be_late else updates.filter(_is_new_or_changed())
                )
            )
        else:
            self.events.append(incoming)
        if not self.table.exists():
            self.table.replace(self._summarize(self.events.read()))
        self._redo_stale_orders()

    def catch_up(self, log: SnapshotLog) -> None:
        """Apply all unmerged loads from the state log, including backdated ones."""
        unmerged = UnmergedLoads(log, self.events)
        self.apply(unmerged.read(), may_be_late=True)
        unmerged.mark_merged()

    def _change_events(self, updates: DataFrame) -> None:
        if not updates.isEmpty():
            self._stale.append(_get_changed_orders(updates))
            self.events.upsert(updates.drop("stored"))

    def _redo_stale_orders(self) -> None:
        stale_orders = self._stale.read()
        if stale_orders.isEmpty():
            return
        recomputed = materialize(
            self._summarize(
                restrict_to_batch(self.events.read(), stale_orders, "order_id")
            )
        )
        self.table.upsert(
            recomputed, removed=filter_pending(stale_orders, recomputed, "order_id")
        )
        self._stale.replace(stale_orders.filter(F.lit(False)))


def _is_new_or_changed() -> Column:
    return F.col("stored").isNull() | any_column_differs("stored", *EVENT_COLUMNS)


def _get_changed_orders(updates: DataFrame) -> DataFrame:
    """Return the orders with new or changed events. A reassigned event affects both its old and new order."""
    order_ids = F.when(F.col("stored").isNull(), F.array("order_id")).otherwise(
        F.array("order_id", "stored.order_id")
    )
    return (
        updates.filter(_is_new_or_changed())
        .select(F.explode(order_ids).alias("order_id"))
        .distinct()
    )


def live_milestones(target: Warehouse) -> OrderSummaries:
    """Return an incremental version of ``int_orders_pivoted`` that avoids rebuilding from the full log."""
    return OrderSummaries(target, "live_milestones", int_orders_pivoted)


def register_findings(findings: DataFrame, target: Warehouse, run: str) -> DataFrame:
    """Upsert the findings of a full audit into ``findings_register`` and return it. Rows are never deleted.

    A failure is ``new`` in the run that first finds it, ``open`` when a later run finds it too, and
    ``resolved`` when one does not. Runs must be merged in order; repeating the latest run is a no-op.
    """
    register = target.table(
        ANALYTICS, "findings_register", REGISTER_KEY, REGISTER_SCHEMA
    )
    failures = findings.filter(F.col("outcome") == "fail").select(
        *REGISTER_KEY, F.struct("order_id").alias("failure")
    )
    found_in = F.coalesce("found_in", F.lit(run))
    status = (
        F.when(F.col("failure").isNull(), "resolved")
        .when(found_in == run, "new")
        .otherwise("open")
    )
    order_id = F.coalesce("failure.order_id", "order_id")
    register.upsert(
        failures.join(register.read(), list(REGISTER_KEY), "full")
        .filter(~status.eqNullSafe(F.col("status")) | (order_id != F.col("order_id")))
        .withColumns(
            {
                "order_id": order_id,
                "status": status,
                "found_in": found_in,
                "changed_in": F.lit(run),
            }
        )
    )
    return register.read()
