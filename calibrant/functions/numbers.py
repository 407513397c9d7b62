"""Expressions for parsing and comparing measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from calibrant.functions.text import matches_format

# Spark's cast alone would also accept "23F", "23d", "NaN" and "Infinity".
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number with a decimal point or comma. Return null on invalid input or overflow."""
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(
        matches_format(text, DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def numbers_in(text: Column) -> Column:
    """Extract all unsigned numbers from a string, matching greedily from left to right."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    return F.regexp_extract_all(normalized, F.lit(r"[0-9]++(?:\.[0-9]++)?"), 0).cast(
        "array<double>"
    )


def within_tolerance(left: Column, right: Column, tolerance: float = 0.1) -> Column:
    """Check that two doubles differ by at most ``tolerance``, with no rounding allowance. False on null."""
    return F.coalesce(F.abs(left - right) <= tolerance, F.lit(False))


def within_limits(value: Column, lower: Column, upper: Column) -> Column:
    """Check that a value lies between two inclusive limits. False on null."""
    return F.coalesce(value.between(lower, upper), F.lit(False))


def total(count_col: str) -> Column:
    """Sum a count column, returning 0 if there are no rows."""
    return F.coalesce(F.sum(count_col), F.lit(0))


def sum_where(count_col: str, condition: Column) -> Column:
    """Sum a count column over the rows that match a condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))
