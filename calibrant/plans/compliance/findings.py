"""Derive findings from audit flags and aggregate them by month, instrument, customer and user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibrant.functions.numbers import total
from calibrant.functions.times import month_start
from calibrant.operators.joins import lookup_join
from calibrant.operators.milestones import event_order
from calibrant.operators.ordered import in_sequence
from calibrant.operators.shaping import (
    alias_columns,
    single_row_df,
    explode_variants,
    union_all,
)
from calibrant.plans.models.audit import RULES
from calibrant.plans.models.milestones import APPROVED, CALIBRATED
from calibrant.plans.models.records import filter_audited_instruments
from calibrant.storage import materialize

# Rule outcome codes, in increasing order of severity.
PASS, UNKNOWN, FAIL = 0, 1, 2
# Rules for which a true flag indicates a violation.
VIOLATED_WHEN_TRUE = ("has_missing_entry_note",)
ROLLING_MONTHS = 3


def outcome(rule: str) -> Column:
    """Map a rule's flag in an audit row to ``PASS``, ``UNKNOWN`` or ``FAIL``."""
    is_violated = F.col(rule) if rule in VIOLATED_WHEN_TRUE else ~F.col(rule)
    return F.when(is_violated, FAIL).when(is_violated.isNull(), UNKNOWN).otherwise(PASS)


def aggregate_rule_outcomes(
    audit_df: DataFrame, *group_cols: str, rules: Sequence[str] = RULES
) -> DataFrame:
    """Return one row per certificate and ``group_cols``, with each rule's worst outcome across its audit rows."""
    return audit_df.groupBy("pdf_filename", *group_cols).agg(
        *(F.max(outcome(rule)).alias(rule) for rule in rules)
    )


def failed_rule_count() -> Column:
    """Count the failed rules in a row of ``aggregate_rule_outcomes``."""
    return sum((F.col(rule) == FAIL).cast("long") for rule in RULES)


def list_rules_with_outcome(outcome_code: int) -> Column:
    """Return the sorted, comma-separated names of a certificate's rules with the given outcome."""
    return F.concat_ws(
        ",", *(F.when(F.col(rule) == outcome_code, rule) for rule in sorted(RULES))
    )


def count_outcomes(outcomes: DataFrame, *group_cols: str) -> DataFrame:
    """Count total, failed and undecided certificates per ``group_cols`` and rule."""
    codes = {"failed": FAIL, "undecided": UNKNOWN}
    totals = outcomes.groupBy(*group_cols).agg(
        F.count("pdf_filename").alias("certificates"),
        *(
            F.count_if(F.col(rule) == code).alias(f"{rule}_{name}")
            for rule in RULES
            for name, code in codes.items()
        ),
    )
    per_rule = {
        rule: {name: F.col(f"{rule}_{name}") for name in codes} for rule in RULES
    }
    return totals.select("*", explode_variants("rule_name", per_rule)).select(
        *group_cols, "rule_name", "certificates", *codes
    )


def audit_findings(audit_df: DataFrame) -> DataFrame:
    """Return one row per certificate and non-passing rule, with outcome ``fail`` or ``unknown``."""
    outcomes = aggregate_rule_outcomes(audit_df, "order_id").unpivot(
        ["pdf_filename", "order_id"], list(RULES), "rule_name", "code"
    )
    return outcomes.filter(F.col("code") != PASS).select(
        "pdf_filename",
        "rule_name",
        "order_id",
        F.when(F.col("code") == FAIL, "fail").otherwise("unknown").alias("outcome"),
    )


def compliance_trend(evidence: DataFrame) -> DataFrame:
    """Compute monthly and rolling failure rates per rule.

    The rolling window spans calendar months, not rows. Undated certificates are grouped under a null
    month, which has no rolling rate.
    """
    with_month_df = evidence.withColumn(
        "month_start", month_start(F.col("calibration_date"))
    )
    monthly_counts = count_outcomes(
        aggregate_rule_outcomes(with_month_df, "month_start"), "month_start"
    )
    month_number = F.year("month_start") * 12 + F.month("month_start")
    rolling_window = (
        Window.partitionBy("rule_name")
        .orderBy(month_number)
        .rangeBetween(1 - ROLLING_MONTHS, 0)
    )
    rolling_rate = F.sum("failed").over(rolling_window) / F.sum("certificates").over(
        rolling_window
    )
    return monthly_counts.withColumns(
        {
            "fail_rate": F.col("failed") / F.col("certificates"),
            "rolling_fail_rate": F.when(F.col("month_start").isNotNull(), rolling_rate),
        }
    )


def compliance_by_instrument(audit_df: DataFrame) -> DataFrame:
    """Roll up failures by brand and model name. ``grain`` distinguishes a null name from a subtotal."""
    group_cols = ("instrument_brand", "instrument_model")
    # Spark's rollup emits no grand total for empty input; an all-null row forces one without affecting the counts.
    outcomes = union_all(
        [
            aggregate_rule_outcomes(audit_df, *group_cols),
            single_row_df(audit_df.sparkSession),
        ]
    )
    aggregates = {
        "grain": F.get(
            F.lit(["model", "brand", None, "total"]), F.grouping_id().cast("int")
        ),
        "certificates": F.count("pdf_filename"),
        "findings": total("failures"),
        "failing_certificates": F.count_if(F.col("failures") > 0),
        "serial_mismatches": F.count_if(F.col("is_serial_synchronized") == FAIL),
    }
    totals = (
        outcomes.withColumn("failures", failed_rule_count())
        .rollup(*group_cols)
        .agg(*alias_columns(aggregates))
    )
    grain_col, *count_cols = aggregates
    return totals.filter(
        (F.col("certificates") > 0) | (F.col(grain_col) == "total")
    ).select(grain_col, *group_cols, *count_cols)


def customer_exposure(evidence: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rank external customers that have failing certificates. Dates cover failures only; ties share a rank."""
    is_failing = failed_rule_count() > 0
    failure_date = F.when(is_failing, F.col("calibration_date"))
    per_instrument = (
        aggregate_rule_outcomes(evidence, "instrument_id", "calibration_date")
        .groupBy("instrument_id")
        .agg(
            F.count("*").alias("certificates"),
            F.count_if(is_failing).alias("failing"),
            F.min(failure_date).alias("first_date"),
            F.max(failure_date).alias("last_date"),
        )
    )
    affected_customers = materialize(
        per_instrument.join(filter_audited_instruments(instruments), "instrument_id")
        .groupBy("customer_id")
        .agg(
            F.sum("certificates").alias("certificates"),
            F.sum("failing").alias("failing_certificates"),
            F.count_if(F.col("failing") > 0).alias("affected_instruments"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter(F.col("failing_certificates") > 0)
    )
    histogram = affected_customers.groupBy("failing_certificates").count()
    ranks = in_sequence(
        histogram, [], [-F.col("failing_certificates")], weight="count"
    ).select(
        "failing_certificates",
        (F.col("position") - F.col("count") + 1).alias("exposure_rank"),
    )
    return lookup_join(affected_customers, ranks, "failing_certificates")


def self_approval_by_user(state_changes: DataFrame) -> DataFrame:
    """Count the orders that each user both calibrated and approved.

    The audit compares only the first calibrator and the last approver; this counts any overlap of roles.
    """
    state = F.col("state_id")
    event = F.struct(*event_order())
    roles = (
        state_changes.filter(
            F.col("order_id").isNotNull() & state.isin(CALIBRATED.state, APPROVED.state)
        )
        .groupBy("order_id", "user_id")
        .agg(
            F.min(F.when(state == CALIBRATED.state, event)).alias("calibration"),
            F.max(F.when(state == APPROVED.state, event)).alias("approval"),
        )
    )
    # Each window partition has only one row per user, regardless of how many events the order has.
    order_window = Window.partitionBy("order_id")
    is_first_calibrator = F.col("calibration") == F.min("calibration").over(
        order_window
    )
    is_last_approver = F.col("approval") == F.max("approval").over(order_window)
    return (
        roles.withColumn("is_flagged", is_first_calibrator & is_last_approver)
        .dropna(subset=["user_id", "calibration"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders_calibrated"),
            F.count("approval").alias("orders_with_both_roles"),
            F.count_if("is_flagged").alias("orders_flagged"),
        )
    )
