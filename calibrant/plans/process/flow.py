"""Order flow analysis: work in progress, state transitions, process variants and log reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calibrant.functions.times import SECONDS_PER_HOUR, calendar_date, elapsed_seconds
from calibrant.operators.milestones import milestone_times
from calibrant.operators.ordered import in_sequence
from calibrant.operators.shaping import explode_variants
from calibrant.plans.models.milestones import (
    APPROVED,
    CALIBRATED,
    EMITTED,
    ENTERED,
    IN_PROCESS,
    UPLOADED,
)
from calibrant.storage import materialize

# The states in which the laboratory still has work to do on an order.
IN_PROGRESS_STATES = tuple(
    milestone.state
    for milestone in (ENTERED, IN_PROCESS, CALIBRATED, EMITTED, APPROVED)
)
# Maps each date on the order record to the milestone that should fall on the same day.
RECORDED_DATES = {
    "entered": ENTERED,
    "calibrated": CALIBRATED,
    "approved": APPROVED,
    "certified": UPLOADED,
}


def _filter_complete_events(state_changes: DataFrame) -> DataFrame:
    """Keep events with a non-null order, state and timestamp, adding a numeric ``event_no`` as a tiebreaker."""
    return state_changes.dropna(subset=["order_id", "state_id", "changed_at"]).select(
        "order_id",
        "state_id",
        "user_id",
        "changed_at",
        F.col("state_change_id").cast("long").alias("event_no"),
    )


def open_orders_by_day(state_changes: DataFrame) -> DataFrame:
    """Count open orders per state and day as a running total of state entries minus exits.

    Orders are never exploded by day, and each window partition has at most one row per calendar day.
    """
    end_of_day_states = (
        _filter_complete_events(state_changes)
        .groupBy("order_id", calendar_date(F.col("changed_at")).alias("day"))
        .agg(F.max_by("state_id", F.struct("changed_at", "event_no")).alias("reached"))
        .withColumn(
            "left", F.lag("reached").over(Window.partitionBy("order_id").orderBy("day"))
        )
    )
    daily_deltas = end_of_day_states.groupBy("day").agg(
        *(
            (
                F.count_if(F.col("reached") == state)
                - F.count_if(F.col("left") == state)
            ).alias(state)
            for state in IN_PROGRESS_STATES
        )
    )
    window = Window.partitionBy("state_id").orderBy("day")
    running_totals = daily_deltas.unpivot(
        "day", list(IN_PROGRESS_STATES), "state_id", "change"
    ).withColumns(
        {
            "order_count": F.sum("change").over(window),
            "until": F.coalesce(F.date_sub(F.lead("day").over(window), 1), "day"),
        }
    )
    return running_totals.filter(F.col("order_count") > 0).select(
        F.explode(F.sequence("day", "until")).alias("calendar_day"),
        "state_id",
        "order_count",
    )


def state_transitions(state_changes: DataFrame) -> DataFrame:
    """Aggregate the transitions between each order's consecutive events, including self-transitions."""
    sequenced_events = in_sequence(
        _filter_complete_events(state_changes),
        ["order_id"],
        ["changed_at", "event_no"],
        carry=["state_id", "user_id", "changed_at"],
    )
    transition_seconds = elapsed_seconds(
        F.col("previous.changed_at"), F.col("changed_at")
    )
    return (
        sequenced_events.filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.state_id").alias("from_state"),
            F.col("state_id").alias("to_state"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_if(F.col("user_id") != F.col("previous.user_id")).alias(
                "handovers"
            ),
            (F.avg(transition_seconds) / SECONDS_PER_HOUR).alias("mean_hours"),
            (F.max(transition_seconds) / SECONDS_PER_HOUR).alias("max_hours"),
        )
    )


def process_variants(state_changes: DataFrame) -> DataFrame:
    """Count orders per path, which lists an order's distinct states by first occurrence, e.g. ``1>2>3>4>8>5``."""
    state_visits = (
        _filter_complete_events(state_changes)
        .groupBy("order_id", "state_id")
        .agg(
            F.min(F.struct("changed_at", "event_no", "state_id")).alias("first_visit"),
            F.count("*").alias("events"),
        )
    )
    # collect_list is bounded to one entry per state code, regardless of the order's event count.
    paths = state_visits.groupBy("order_id").agg(
        F.array_join(
            F.sort_array(F.collect_list("first_visit"))["state_id"], ">"
        ).alias("state_path"),
        F.sum("events").alias("events"),
        (F.max("events") > 1).alias("has_repeats"),
    )
    variants = materialize(
        paths.groupBy("state_path").agg(
            F.count("*").alias("order_count"),
            F.sum("events").alias("event_count"),
            F.count_if("has_repeats").alias("orders_with_repeats"),
        )
    )
    return variants.withColumn(
        "share", F.col("order_count") / variants.agg(F.sum("order_count")).scalar()
    )


def order_log_reconciliation(orders: DataFrame, state_changes: DataFrame) -> DataFrame:
    """Return the fields that differ between each order and its state change log.

    Dates are compared at day granularity. A value that is null on only one side counts as a mismatch.
    """
    event_sort_key = F.struct("changed_at", F.col("state_change_id").cast("long"))
    log_summary = (
        state_changes.dropna(subset=["order_id", "changed_at"])
        .groupBy("order_id")
        .agg(
            *milestone_times(list(RECORDED_DATES.values())),
            F.max_by("state_id", event_sort_key).alias("logged_state"),
        )
    )
    comparisons = {
        name: {
            "order_value": calendar_date(F.col(f"{name}_at")).cast("string"),
            "log_value": calendar_date(F.col(f"ts_{milestone.name}")).cast("string"),
        }
        for name, milestone in RECORDED_DATES.items()
    }
    comparisons["last_state"] = {
        "order_value": F.col("last_state_id"),
        "log_value": F.col("logged_state"),
    }
    return (
        orders.join(log_summary, "order_id", "left")
        .select("order_id", explode_variants("field_name", comparisons))
        .filter(~F.col("order_value").eqNullSafe(F.col("log_value")))
    )
