"""Projections, filters and unions. None of these trigger a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def rename_and_cast(
    df: DataFrame, mapping: Mapping[str, tuple[str, str] | Column]
) -> DataFrame:
    """Select each output column from a ``(source column, type)`` pair or a column expression."""
    return df.select(
        *(
            (
                source
                if isinstance(source, Column)
                else F.col(source[0]).cast(source[1])
            ).alias(name)
            for name, source in mapping.items()
        )
    )


def exclude_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Drop rows whose ``column`` is in ``values``. As with SQL ``NOT IN``, nulls are dropped too."""
    return df.filter(~F.col(column).isin(*values))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding each one's name as the first column, ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per variant: its name in ``label_col``, then its columns."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(name).alias(label_col), *alias_columns(columns))
                for name, columns in variants.items()
            )
        )
    )


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, 1, 1).select()
