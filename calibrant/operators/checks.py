"""Data quality checks. Each returns its results as a DataFrame instead of raising on bad data."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.functions.times import elapsed_hours, instant
from calibrant.operators.joins import Keys, key_list
from calibrant.operators.shaping import explode_variants


def check_not_null(df: DataFrame, columns: Keys) -> DataFrame:
    """Return each row once per null value in ``columns``, with ``column_name`` identifying the null column."""
    null_checks = {
        name: {"_is_null": F.col(name).isNull()} for name in key_list(columns)
    }
    invalid_df = df.filter(" OR ".join(f"`{name}` IS NULL" for name in null_checks))
    return (
        invalid_df.select("*", explode_variants("column_name", null_checks))
        .filter("_is_null")
        .drop("_is_null")
    )


def count_keys(df: DataFrame, keys: Mapping[str, Keys]) -> DataFrame:
    """Compute ``row_count`` per value of each named key, labelled by ``key_name``, in a single scan and shuffle."""
    key_sets = {name: key_list(key) for name, key in keys.items()}
    columns = list(dict.fromkeys(column for key in key_sets.values() for column in key))
    grouping_mask = F.array(*[F.grouping(column) == 1 for column in columns])
    names = [
        F.when(grouping_mask == F.lit([column not in key for column in columns]), name)
        for name, key in key_sets.items()
    ]
    grouped = df.groupingSets(list(key_sets.values()), *columns)
    return grouped.agg(
        F.coalesce(*names).alias("key_name"), F.count("*").alias("row_count")
    )


def check_unique(df: DataFrame, columns: Keys) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys containing nulls are ignored."""
    counts = count_keys(df.dropna(subset=key_list(columns)), {"key": columns})
    return counts.filter(F.col("row_count") > 1).drop("key_name")


def check_freshness(
    df: DataFrame,
    column: str,
    check_times: Sequence[datetime],
    warn_after_hours: float = 48,
    error_after_hours: float = 72,
) -> DataFrame:
    """Return the latest row's age and status (pass, warn or error) at each check time. Empty input has status error."""
    latest_df = df.agg(F.max(column).alias("loaded_at"))
    age = elapsed_hours(F.col("loaded_at"), F.col("checked_at"))
    status = (
        F.when(age <= warn_after_hours, "pass")
        .when(age <= error_after_hours, "warn")
        .otherwise("error")
    )
    return latest_df.select(
        F.explode(F.array(*map(instant, check_times))).alias("checked_at"), "loaded_at"
    ).withColumns({"age_hours": age, "status": status})
