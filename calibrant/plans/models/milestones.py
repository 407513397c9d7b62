"""Order milestones, one row per order: the timestamp and user for each state, and the duration of each stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.functions.times import elapsed_days
from calibrant.operators.milestones import Milestone, pivot_milestones

# State codes from the operational database. A certificate may be emitted and approved again
# after a correction, so those two milestones use the last occurrence.
ENTERED = Milestone("entered", "1", "first", "lowest")
IN_PROCESS = Milestone("in_process", "2", "first", "lowest")
CALIBRATED = Milestone("calibrated", "3", "first", "event")
EMITTED = Milestone("emitted", "4", "last", "event")
APPROVED = Milestone("approved", "8", "last", "event")
UPLOADED = Milestone("uploaded", "5", "first", "event")
CANCELED = Milestone("canceled", "6", "first", None)
MILESTONES = (ENTERED, IN_PROCESS, CALIBRATED, EMITTED, APPROVED, UPLOADED, CANCELED)

# Maps each stage to its start and end milestones.
STAGES = {
    "days_entered": (ENTERED, IN_PROCESS),
    "days_in_process": (IN_PROCESS, CALIBRATED),
    "days_to_emit": (CALIBRATED, EMITTED),
    "days_to_approve": (EMITTED, APPROVED),
    "days_to_upload": (APPROVED, UPLOADED),
    "days_certificate_delay": (CALIBRATED, UPLOADED),
}


def int_orders_pivoted(state_changes: DataFrame) -> DataFrame:
    """Pivot state changes to one row per order and add stage durations, which may be negative.

    Events with a null order id are grouped into a row of their own.
    """
    durations = {
        stage: elapsed_days(F.col(f"ts_{start.name}"), F.col(f"ts_{end.name}"))
        for stage, (start, end) in STAGES.items()
    }
    return pivot_milestones(state_changes, "order_id", MILESTONES).withColumns(
        durations
    )


def get_sign_offs(state_changes: DataFrame) -> DataFrame:
    """Return the calibration and approval milestones for each non-null order id that has either."""
    sign_off_events = state_changes.filter(
        F.col("order_id").isNotNull()
        & F.col("state_id").isin(CALIBRATED.state, APPROVED.state)
    )
    return pivot_milestones(sign_off_events, "order_id", [CALIBRATED, APPROVED])


def get_canceled_orders(state_changes: DataFrame) -> DataFrame:
    """Return the distinct ids of orders that have a timestamped cancellation event."""
    cancellations = state_changes.filter(
        (F.col("state_id") == CANCELED.state) & F.col("changed_at").isNotNull()
    )
    return cancellations.select("order_id").distinct()
