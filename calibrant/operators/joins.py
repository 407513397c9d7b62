"""Skew-tolerant joins.

None of these force a broadcast. Spark broadcasts a side if it is small enough, and otherwise
shuffles both sides.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.storage import fits_broadcast

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both join sides come directly
    from a shuffle, which is not the case for a table just grouped by that key. Null-safe keys are
    hashed differently from plain keys, so here both sides always come directly from a shuffle.
    """
    aliases = {key: f"_sought_{key}" for key in key_list(on)}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def filter_pending(df: DataFrame, processed_df: DataFrame, key: Keys) -> DataFrame:
    """Return the rows whose key is not in ``processed_df``."""
    return lookup_join(df, processed_df.select(*key_list(key)), key, "left_anti")


def restrict_to_batch(
    df: DataFrame, batch_df: DataFrame, key: Keys = "pdf_filename"
) -> DataFrame:
    """Return the rows whose key is in ``batch_df``."""
    return lookup_join(df, batch_df.select(*key_list(key)), key, "left_semi")


def prefilter_lookup_table(
    lookup_df: DataFrame, batch_df: DataFrame, key: Keys
) -> DataFrame:
    """Filter a large lookup table to the keys of a small batch before joining them.

    Spark cannot broadcast the left side of a left join, and would shuffle the whole lookup table for
    every batch. If the batch is also large, or the table is small, the table is returned unchanged.
    """
    should_prefilter = not fits_broadcast(lookup_df) and fits_broadcast(
        batch_df.select(*key_list(key))
    )
    return (
        restrict_to_batch(lookup_df, batch_df, key) if should_prefilter else lookup_df
    )


def new_files(listing_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Return files not yet ingested, matched by exact name. A modified file with a known name is not new."""
    return filter_pending(
        listing_df, ingested_df.select("pdf_filename").distinct(), "pdf_filename"
    )


def attach_parameters(df: DataFrame, parameters_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row.

    Uses a scalar subquery, so rows are never dropped or duplicated: an empty ``parameters_df``
    yields nulls, and more than one parameter row raises an error.
    """
    parameters_struct = parameters_df.select(F.struct("*")).scalar()
    return df.withColumn("_parameters", parameters_struct).select(
        *df.columns, "_parameters.*"
    )


def effective_date_join(
    df: DataFrame, periods: DataFrame, date_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Left-join each row to every period that contains its ``date_col``, both bounds inclusive.

    Periods are exploded by calendar year, which turns the range join into an equi-join: a row is
    compared only with the periods in its own year. A period with a null bound matches nothing.
    """
    periods_by_year = periods.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "_year", F.explode(F.sequence(F.year(start_col), F.year(end_col)))
    )
    in_period = (F.year(date_col) == F.col("_year")) & F.col(date_col).between(
        F.col(start_col), F.col(end_col)
    )
    return df.join(periods_by_year, in_period, "left").drop("_year")
