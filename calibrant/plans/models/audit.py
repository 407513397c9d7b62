"""Compliance audit that validates each accepted certificate against its reference records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.functions import rules
from calibrant.operators.joins import (
    attach_parameters,
    effective_date_join,
    lookup_join,
)
from calibrant.plans.models.certificates import filter_accepted

# The calibration procedure version currently in effect.
PROCEDURE_VERSION = "v00"
# Maps each ambient condition limited by the procedure to its certificate column.
MAGNITUDES = {
    "temperature": "nominal_temperature_c",
    "humidity": "nominal_humidity_pct",
}
# Maps each rule to its input columns. The output flag column is named after the rule function.
RULE_INPUTS = {
    rules.is_duty_segregation_compliant: ("user_calibrated", "user_approved"),
    rules.has_missing_entry_note: ("entry_note_id", "is_onsite_calibration"),
    rules.is_date_synchronized: ("calibration_date", "calibrated_at"),
    rules.is_serial_synchronized: ("serial_number", "registered_serial_number"),
    rules.is_temp_within_limits: (
        "nominal_temperature_c",
        "temperature_lower",
        "temperature_upper",
    ),
    rules.is_humidity_within_limits: (
        "nominal_humidity_pct",
        "humidity_lower",
        "humidity_upper",
    ),
    rules.is_temp_uncertainty_valid: ("temperature_uncertainty_c", "min_temp_u"),
    rules.is_hum_uncertainty_valid: ("humidity_uncertainty_pct", "min_hum_u"),
}
RULES = tuple(rule.__name__ for rule in RULE_INPUTS)
ORDER_COLUMNS = (
    "instrument_id",
    "entry_note_id",
    "is_onsite_calibration",
    "calibrated_at",
)
AUDIT_BASE_COLUMNS = (
    "order_id",
    "pdf_filename",
    "instrument_brand",
    "instrument_model",
)
EVIDENCE_COLUMNS = (
    *AUDIT_BASE_COLUMNS,
    *(
        name
        for rule, inputs in RULE_INPUTS.items()
        for name in (*inputs, rule.__name__)
    ),
)
AUDIT_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in AUDIT_BASE_COLUMNS),
        *(f"{rule} boolean" for rule in RULES),
    ]
)


def filter_limits(
    limits: DataFrame, magnitude: str, version: str = PROCEDURE_VERSION
) -> DataFrame:
    """Return the limits that exactly match the given magnitude and procedure version."""
    return limits.filter(
        (F.col("magnitude") == magnitude) & (F.col("procedure_version") == version)
    )


def aggregate_max_limits(limits: DataFrame, *group_columns: str) -> DataFrame:
    """Take the maximum of each limit independently. Without ``group_columns``, return one row even for empty input."""
    return limits.groupBy(*group_columns).agg(
        *(F.max(name).alias(name) for name in ("lower_limit", "upper_limit"))
    )


def attach_limits(
    certificates: DataFrame, limits: DataFrame, version: str = PROCEDURE_VERSION
) -> DataFrame:
    """Add ``<magnitude>_lower`` and ``<magnitude>_upper`` columns for temperature and humidity."""
    for magnitude in MAGNITUDES:
        bounds = aggregate_max_limits(filter_limits(limits, magnitude, version))
        certificates = attach_parameters(
            certificates, bounds.toDF(f"{magnitude}_lower", f"{magnitude}_upper")
        )
    return certificates


def order_records(
    orders: DataFrame, instruments: DataFrame, milestones: DataFrame
) -> DataFrame:
    """Return one denormalized row per order, with its instrument details and sign-offs.

    The state log may contain orders missing from the orders table. Joining these tables here, at one
    row per order, leaves only one join that can be skewed by an order with many certificates.
    """
    registered_instruments = instruments.withColumnRenamed(
        "serial_number", "registered_serial_number"
    )
    order_details = lookup_join(
        orders.select("order_id", *ORDER_COLUMNS),
        registered_instruments,
        "instrument_id",
    )
    sign_offs = milestones.select(
        "order_id", "user_calibrated", "user_approved"
    ).filter(F.col("order_id").isNotNull())
    return order_details.join(sign_offs, "order_id", "full")


def attach_order_records(certificates: DataFrame, records: DataFrame) -> DataFrame:
    """Left join certificates to ``order_records``. Certificates with no matching order are kept, with nulls."""
    return lookup_join(certificates, records, "order_id")


def attach_thresholds(
    certificates: DataFrame,
    limits: DataFrame,
    floors: DataFrame,
    version: str = PROCEDURE_VERSION,
) -> DataFrame:
    """Add ambient limits and the uncertainty floors for the calibration date. Overlapping periods yield one row each."""
    with_floors = effective_date_join(
        certificates, floors, "calibration_date", "valid_from", "valid_to"
    )
    return attach_limits(with_floors, limits, version)


def audit_evidence(
    parsed: DataFrame,
    records: DataFrame,
    limits: DataFrame,
    floors: DataFrame,
    version: str = PROCEDURE_VERSION,
) -> DataFrame:
    """Return the accepted certificates with all rule inputs and the eight rule results."""
    return with_verdicts(
        attach_thresholds(
            attach_order_records(filter_accepted(parsed), records),
            limits,
            floors,
            version,
        )
    )


def with_verdicts(evidence: DataFrame) -> DataFrame:
    """Add one boolean result column per rule."""
    return evidence.withColumns(
        {
            rule.__name__: rule(*map(F.col, inputs))
            for rule, inputs in RULE_INPUTS.items()
        }
    )


def select_audit_columns(evidence: DataFrame) -> DataFrame:
    """Select the audit table columns from the output of ``audit_evidence``."""
    return evidence.select(*AUDIT_BASE_COLUMNS, *RULES)


def fct_audit(
    parsed: DataFrame,
    orders: DataFrame,
    instruments: DataFrame,
    milestones: DataFrame,
    limits: DataFrame,
    floors: DataFrame,
    version: str = PROCEDURE_VERSION,
) -> DataFrame:
    """Return one row per accepted certificate and matching floor period, including orphans and canceled orders."""
    records = order_records(orders, instruments, milestones)
    return select_audit_columns(
        audit_evidence(parsed, records, limits, floors, version)
    )
