"""Streaming jobs for snapshot rows from the operational database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.functions.bitmaps import bitmap_bit_mask, bitmap_word_index
from calibrant.functions.rules import is_duty_segregation_compliant
from calibrant.functions.times import calendar_date
from calibrant.jobs.merging import OrderSummaries, get_newer_rows
from calibrant.operators.joins import restrict_to_batch
from calibrant.operators.snapshots import INGESTED_AT_COLUMN, get_current_rows
from calibrant.plans.models.milestones import get_sign_offs
from calibrant.plans.models.records import stage_orders
from calibrant.sources.tables import Table
from calibrant.sources.warehouse import ANALYTICS, INTERMEDIATE, STAGING, Warehouse
from calibrant.streaming.batches import catch_up

DUTY_SCHEMA = """
    order_id string, ts_calibrated timestamp_ntz, ts_approved timestamp_ntz,
    user_calibrated string, user_approved string, is_duty_segregation_compliant boolean"""
DAILY_COUNT_SCHEMA = "calendar_day date, state_id string, event_count bigint"


def stream_current_orders(order_rows: DataFrame, target: Warehouse) -> Table:
    """Upsert each order's latest row into ``current_orders``, which also serves as the stream's state."""

    def to_staging_schema(df: DataFrame) -> DataFrame:
        return stage_orders(df, INGESTED_AT_COLUMN).withColumnRenamed(
            INGESTED_AT_COLUMN, "loaded_at"
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        current_orders.upsert(
            get_newer_rows(
                to_staging_schema(get_current_rows(batch_df)),
                current_orders,
                "loaded_at",
            ),
            tag=tag,
        )

    current_orders = target.table(
        STAGING,
        "current_orders",
        ["order_id"],
        to_staging_schema(order_rows).schema.toDDL(),
    )
    catch_up(order_rows, target, "current_orders", process_batch)
    return current_orders


def stream_duty_segregation(event_rows: DataFrame, target: Warehouse) -> Table:
    """Maintain ``duty_segregation``, which records whether each order's approver and calibrator differ.

    A correction can retract any event, so all events must be retained. They are keyed by event id
    because per-order state would put every event of a standing order into a single value.
    """

    def compute_compliance(state_changes: DataFrame) -> DataFrame:
        is_compliant = is_duty_segregation_compliant(
            F.col("user_calibrated"), F.col("user_approved")
        )
        return get_sign_offs(state_changes).withColumn(
            "is_duty_segregation_compliant", is_compliant
        )

    summaries = OrderSummaries(
        target, "duty_segregation", compute_compliance, DUTY_SCHEMA
    )
    catch_up(
        event_rows,
        target,
        "duty_segregation",
        lambda batch_df, tag: summaries.apply(batch_df, may_be_late=True),
    )
    return summaries.table


def stream_daily_state_counts(event_rows: DataFrame, target: Warehouse) -> Table:
    """Maintain exact distinct event counts per day and state in ``daily_state_counts``.

    Every load repeats all earlier events, so Spark's state store tracks seen ids in one bitmap per
    block of ids. Unlike ``dropDuplicates``, this deduplicates before the shuffle, and it spreads a
    high-volume day over many keys. Each micro-batch re-aggregates the blocks of the affected days.
    """
    group_keys = ["calendar_day", "state_id"]
    blocks = target.table(INTERMEDIATE, "daily_state_blocks", [*group_keys, "block"])
    counts = target.table(
        ANALYTICS, "daily_state_counts", group_keys, DAILY_COUNT_SCHEMA
    )
    block_counts = (
        event_rows.dropna(subset="created_at")
        .groupBy(
            calendar_date(F.col("created_at")).alias("calendar_day"),
            F.col("id_estado").alias("state_id"),
            bitmap_word_index(F.col("id")).alias("block"),
        )
        .agg(F.bit_count(F.bit_or(bitmap_bit_mask(F.col("id")))).alias("events"))
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Omit the idempotency tag: a replayed batch must be fully evaluated for its state to be committed.
        affected_groups = blocks.upsert(batch_df).select(*group_keys).distinct()
        affected_blocks = restrict_to_batch(blocks.read(), affected_groups, group_keys)
        counts.upsert(
            affected_blocks.groupBy(*group_keys).agg(
                F.sum("events").alias("event_count")
            )
        )

    catch_up(block_counts, target, "daily_state_counts", process_batch, mode="update")
    return counts
