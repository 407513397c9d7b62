"""Predicates for audit rules and extraction accuracy. Each defines its own null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from calibrant.functions.numbers import within_limits, within_tolerance
from calibrant.functions.text import normalized_equals
from calibrant.functions.times import calendar_date

# Maximum allowed difference between an extracted reading and its label.
TEMPERATURE_TOLERANCE_C = 0.1
HUMIDITY_TOLERANCE_PCT = 0.1


def is_duty_segregation_compliant(calibrator: Column, approver: Column) -> Column:
    """Check that the calibrator and the approver differ. Null if either is null."""
    return calibrator != approver


def has_missing_entry_note(entry_note: Column, is_onsite: Column) -> Column:
    """Flag in-house work that has no entry note. True indicates a violation; false if there is no order."""
    return entry_note.isNull() & is_onsite.eqNullSafe(False)


def is_date_synchronized(printed_date: Column, calibrated_at: Column) -> Column:
    """Check that the certificate date matches the order's calibration date. False if either is null."""
    return F.coalesce(printed_date == calendar_date(calibrated_at), F.lit(False))


def is_serial_synchronized(printed: Column, registered: Column) -> Column:
    """Check that the certificate's serial number matches the order's instrument. False if either serial is null."""
    return normalized_equals(printed, registered)


def is_temp_within_limits(temperature: Column, lower: Column, upper: Column) -> Column:
    """Check that room temperature is within the procedure's limits. False if the reading or a limit is null."""
    return within_limits(temperature, lower, upper)


def is_humidity_within_limits(humidity: Column, lower: Column, upper: Column) -> Column:
    """Check that room humidity is within the procedure's limits. False if the reading or a limit is null."""
    return within_limits(humidity, lower, upper)


def _meets_minimum(uncertainty: Column, floor: Column) -> Column:
    return uncertainty.isNotNull() & (uncertainty >= floor)


def is_temp_uncertainty_valid(uncertainty: Column, floor: Column) -> Column:
    """Check that temperature uncertainty is at least the lab's floor. False if unstated, null without a floor."""
    return _meets_minimum(uncertainty, floor)


def is_hum_uncertainty_valid(uncertainty: Column, floor: Column) -> Column:
    """Check that humidity uncertainty is at least the lab's floor. False if unstated, null without a floor."""
    return _meets_minimum(uncertainty, floor)


def is_serial_match(label: Column, predicted: Column) -> Column:
    return normalized_equals(label, predicted)


def is_temperature_match(label: Column, predicted: Column) -> Column:
    return within_tolerance(label, predicted, TEMPERATURE_TOLERANCE_C)


def is_humidity_match(label: Column, predicted: Column) -> Column:
    return within_tolerance(label, predicted, HUMIDITY_TOLERANCE_PCT)
