"""Effective-dated values, valid from ``since`` (inclusive) to ``until`` (exclusive)."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calibrant.functions.times import calendar_date, instant
from calibrant.operators.joins import lookup_join

OPEN_END_DATE = date.max


def build_timeline(changes: DataFrame, key: str, changed_at_col: str) -> DataFrame:
    """Convert each key's changes into validity periods covering all time, with nulls before the first change.

    If a key changes several times in one day, only the last change is kept.
    """
    key_window = Window.partitionBy(key).orderBy(changed_at_col)
    change_date = calendar_date(F.col(changed_at_col))
    values = F.struct(*changes.drop(key, changed_at_col).columns)
    period = F.struct(
        change_date.alias("since"),
        F.coalesce(F.lead(change_date).over(key_window), F.lit(OPEN_END_DATE)).alias(
            "until"
        ),
        values.alias("values"),
    )
    min_date = calendar_date(instant(datetime.min))
    initial_period = F.struct(
        min_date.alias("since"), change_date.alias("until"), F.lit(None).alias("values")
    )
    periods = F.when(
        F.row_number().over(key_window) == 1, F.array(initial_period, period)
    ).otherwise(F.array(period))
    return (
        changes.select(key, periods.alias("periods"))
        .select(key, F.inline("periods"))
        .filter(F.col("since") < F.col("until"))
        .select(key, "since", "until", "values.*")
    )


def join_timeline(df: DataFrame, timeline: DataFrame, key: str) -> DataFrame:
    """Split each row's period wherever its key's ``timeline`` changes, and add the values valid in each part."""
    joined_df = lookup_join(
        df, timeline.withColumnsRenamed({"since": "_since", "until": "_until"}), key
    )
    overlaps = joined_df.withColumns(
        {"since": F.greatest("since", "_since"), "until": F.least("until", "_until")}
    )
    return overlaps.filter(F.col("since") < F.col("until")).drop("_since", "_until")
