"""Exact quantiles for groups too large for Spark's ``percentile``, which holds a group in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.operators.ordered import in_sequence


def rank_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's distinct non-null values with ``copies``, ``position`` and ``group_size``.

    ``copies`` is the value's frequency, and ``position`` its cumulative frequency in the sorted group.
    """
    histogram = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value.alias("value"))
        .agg((F.sum(weight_col) if weight_col else F.count("*")).alias("copies"))
    )
    return in_sequence(histogram, group_cols, ["value"], weight="copies")


def quantile(probability: float) -> Column:
    """Return an aggregate over ``rank_values`` output for the exact quantile, with linear interpolation."""
    index = probability * (F.col("group_size") - 1)
    lower = F.min(F.when(F.col("position") > F.floor(index), F.col("value")))
    upper = F.min(F.when(F.col("position") > F.ceil(index), F.col("value")))
    fraction = F.max(index - F.floor(index))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
