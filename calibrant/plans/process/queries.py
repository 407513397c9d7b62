"""Process mining reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from calibrant.operators import milestones
from calibrant.plans.models.catalog import Lab
from calibrant.plans.models.milestones import get_canceled_orders
from calibrant.plans.process import durations, flow, instruments
from calibrant.sources.schemas import STATE_CHANGES


def rank_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank events within each order and state, ascending and descending. A rank above 1 indicates rework."""
    events = Lab.open(spark, data_dir)["stg_order_state_changes"]
    return milestones.rank_occurrences(
        events.select("state_change_id", "order_id", "state_id", "changed_at")
    )


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each in-progress state at the end of every calendar day."""
    return flow.open_orders_by_day(Lab.open(spark, data_dir)["stg_order_state_changes"])


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency, duration and number of user handovers for each state transition."""
    return flow.state_transitions(Lab.open(spark, data_dir)["stg_order_state_changes"])


def process_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct state paths and the share of orders that followed each."""
    return flow.process_variants(Lab.open(spark, data_dir)["stg_order_state_changes"])


def order_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date and last-state mismatches between each order and its state change log."""
    lab = Lab.open(spark, data_dir)
    return flow.order_log_reconciliation(
        lab["stg_orders"], lab["stg_order_state_changes"]
    )


def cycle_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stage's duration in days by priority, with the exact median and 90th percentile."""
    lab = Lab.open(spark, data_dir)
    return durations.cycle_time_summary(lab["int_orders_pivoted"], lab["stg_orders"])


def approx_cycle_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each stage's duration, per entry year and overall."""
    return durations.approx_cycle_time_quantiles(
        Lab.open(spark, data_dir)["int_orders_pivoted"]
    )


def approx_orders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct orders each user handled, per year and overall."""
    return durations.approx_orders_per_user(Lab.open(spark, data_dir)[STATE_CHANGES])


def promised_date_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-time delivery against the promised date, per month and priority."""
    lab = Lab.open(spark, data_dir)
    return durations.promised_date_performance(
        lab["stg_orders"], get_canceled_orders(lab["stg_order_state_changes"])
    )


def recalibration_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each instrument's calibrations chronologically, with the days since the previous one."""
    return instruments.recalibration_intervals(Lab.open(spark, data_dir)["stg_orders"])


def instrument_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instrument records into physical devices by shared serial numbers and asset tags."""
    lab = Lab.open(spark, data_dir)
    return instruments.instrument_identity_groups(
        lab["stg_customer_instruments"], lab["stg_orders"]
    )
