"""Point-in-time audit results for past load dates, using only the data available on each date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calibrant.functions.numbers import total
from calibrant.functions.rules import is_duty_segregation_compliant
from calibrant.functions.times import calendar_date
from calibrant.operators.milestones import event_order
from calibrant.operators.shaping import alias_columns, explode_variants, union_all
from calibrant.operators.snapshots import INGESTED_AT_COLUMN, detect_row_changes
from calibrant.operators.spreading import estimate_sort_partitions
from calibrant.operators.timelines import OPEN_END_DATE, join_timeline, build_timeline
from calibrant.plans.compliance.findings import count_outcomes, aggregate_rule_outcomes
from calibrant.plans.history.changes import AUDITED_COLUMNS
from calibrant.plans.models import audit, records
from calibrant.plans.models.certificates import filter_accepted, parse_replies
from calibrant.plans.models.milestones import APPROVED, CALIBRATED
from calibrant.plans.models.settings import AuditSettings
from calibrant.sources.schemas import FLOORS, LEDGER, LIMITS, LOG_SCHEMAS
from calibrant.sources.warehouse import Sources

COUNT_COLUMNS = ("certificates", "failed", "undecided")


def get_sources_as_of(
    sources: Sources, as_of_date: date | None
) -> dict[str, DataFrame]:
    """Return the audit inputs without rows loaded or extracted after ``as_of_date``; ``None`` empties the ledger and logs."""
    time_cols = {
        LEDGER: "_processed_at",
        **dict.fromkeys(LOG_SCHEMAS, INGESTED_AT_COLUMN),
    }
    filtered = {
        name: sources[name].filter(calendar_date(F.col(column)) <= F.lit(as_of_date))
        for name, column in time_cols.items()
    }
    return {**filtered, LIMITS: sources[LIMITS], FLOORS: sources[FLOORS]}


def audit_as_of(
    ledger: DataFrame,
    order_log: DataFrame,
    event_log: DataFrame,
    instrument_log: DataFrame,
    limits: DataFrame,
    floors: DataFrame,
    settings: AuditSettings = AuditSettings(),
) -> DataFrame:
    """Compute rule totals per load date, auditing each certificate once per validity period rather than per day."""
    parsed_df = filter_accepted(parse_replies(ledger, settings.id_format))
    certificates = audit.attach_thresholds(
        parsed_df, limits, floors, settings.procedure_version
    ).withColumns(
        {"since": calendar_date(F.col("_processed_at")), "until": F.lit(OPEN_END_DATE)}
    )
    for timeline in (
        _build_order_timeline(order_log, instrument_log),
        _build_sign_off_timeline(event_log),
    ):
        certificates = join_timeline(certificates, timeline, "order_id")
    outcomes = aggregate_rule_outcomes(
        audit.with_verdicts(certificates), "since", "until"
    )
    load_dates = order_log.select(
        calendar_date(F.col(INGESTED_AT_COLUMN)).alias("as_of_date")
    ).distinct()
    return _compute_running_totals(
        load_dates, count_outcomes(outcomes, "since", "until")
    )


def _get_column_changes(
    log: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Return the rows where ``columns`` change, filling the log's other value columns with nulls."""
    return union_all(
        [log.filter(F.lit(False)), detect_row_changes(log, columns, tasks)]
    )


def _build_order_timeline(order_log: DataFrame, instrument_log: DataFrame) -> DataFrame:
    orders = records.stage_orders(
        _get_column_changes(order_log, *AUDITED_COLUMNS.values()), INGESTED_AT_COLUMN
    )
    instruments = records.stage_instruments(
        _get_column_changes(instrument_log, "id_cliente", "nro_serie"),
        INGESTED_AT_COLUMN,
    )
    serial = F.when(
        F.col("customer_id") != records.INTERNAL_CUSTOMER_ID, F.col("serial_number")
    )
    serials = instruments.select(
        "instrument_id", INGESTED_AT_COLUMN, serial.alias("registered_serial_number")
    )
    order_timeline = build_timeline(
        orders.select("order_id", INGESTED_AT_COLUMN, *audit.ORDER_COLUMNS),
        "order_id",
        INGESTED_AT_COLUMN,
    )
    return join_timeline(
        order_timeline,
        build_timeline(serials, "instrument_id", INGESTED_AT_COLUMN),
        "instrument_id",
    )


def _get_sign_off_changes(event_log: DataFrame) -> DataFrame:
    """Return the rows where an event becomes, changes as, or stops being a sign-off (calibration or approval).

    Other rows can only end a sign-off, which needs just the id and timestamp, so their values are nulled before the shuffle.
    """
    columns = ("id_orden", "id_estado", "id_usuario", "created_at")
    is_sign_off = F.col("id_orden").isNotNull() & F.col("id_estado").isin(
        CALIBRATED.state, APPROVED.state
    )
    masked_log = event_log.withColumns(
        {name: F.when(is_sign_off, F.col(name)) for name in columns}
    )
    # Spark sizes partitions by shuffle bytes, which shrink far more than the memory needed for sorting.
    num_partitions = estimate_sort_partitions(event_log)
    changes = _get_column_changes(masked_log, *columns, tasks=num_partitions).filter(
        is_sign_off | F.col("previous").isNotNull()
    )
    # Force a stage boundary so that a task does not hold the upstream and downstream sorts in memory at once.
    return records.stage_state_changes(changes, INGESTED_AT_COLUMN).repartition(
        num_partitions, "state_change_id"
    )


def _build_sign_off_timeline(event_log: DataFrame) -> DataFrame:
    """Track each order's first calibrator and last approver, with a new period when the duty segregation verdict changes.

    An event that is still current is emitted once, on its ingestion date, and carried forward from there.
    Only the few events that were later corrected are exploded to one row per day until the correction.
    """
    events = build_timeline(
        _get_sign_off_changes(event_log), "state_change_id", INGESTED_AT_COLUMN
    )
    is_current = F.col("until") == F.lit(OPEN_END_DATE)
    days = F.when(is_current, F.array("since")).otherwise(F.sequence("since", "until"))
    event = F.struct(*event_order(), "user_id")
    running_window = Window.partitionBy("order_id").orderBy("day")

    candidates, users = {}, {}
    for milestone, agg_func, combine_func in (
        (CALIBRATED, F.min, F.least),
        (APPROVED, F.max, F.greatest),
    ):
        is_candidate = (F.col("state_id") == milestone.state) & (
            F.col("day") < F.col("until")
        )
        daily_col = f"{milestone.name}_today"
        current_col = f"{milestone.name}_lasting"
        candidates |= {
            daily_col: agg_func(F.when(is_candidate & ~is_current, event)),
            current_col: agg_func(F.when(is_candidate & is_current, event)),
        }
        users[f"user_{milestone.name}"] = combine_func(
            daily_col, agg_func(current_col).over(running_window)
        )["user_id"]

    verdict = is_duty_segregation_compliant(*map(F.col, users))
    daily_sign_offs = (
        events.filter(
            F.col("order_id").isNotNull()
            & F.col("state_id").isin(CALIBRATED.state, APPROVED.state)
        )
        .withColumn("day", F.explode(days))
        .groupBy("order_id", "day")
        .agg(*alias_columns(candidates))
        .select("order_id", "day", *alias_columns(users))
        .withColumn("is_turn", ~verdict.eqNullSafe(F.lag(verdict).over(running_window)))
    )
    return build_timeline(
        daily_sign_offs.filter("is_turn").drop("is_turn"), "order_id", "day"
    )


def _compute_running_totals(
    load_dates: DataFrame, period_counts: DataFrame
) -> DataFrame:
    """Return running totals on each load date, adding a period's counts at its start and subtracting them at its end."""
    deltas = {
        boundary: {
            "as_of_date": F.col(boundary),
            **{name: sign * F.col(name) for name in COUNT_COLUMNS},
        }
        for boundary, sign in (("since", 1), ("until", -1))
    }
    date_spine = load_dates.withColumns(
        {"rule_name": F.explode(F.lit(list(audit.RULES))), "is_read": F.lit(True)}
    )
    running_window = Window.partitionBy("rule_name").orderBy("as_of_date")
    return (
        union_all(
            [
                period_counts.select("rule_name", explode_variants("edge", deltas)),
                date_spine,
            ]
        )
        .groupBy("as_of_date", "rule_name")
        .agg(
            *(total(name).alias(name) for name in COUNT_COLUMNS),
            F.bool_or("is_read").alias("is_read"),
        )
        .withColumns({name: F.sum(name).over(running_window) for name in COUNT_COLUMNS})
        .filter("is_read")
        .drop("is_read")
    )
