"""Impact analysis and coverage checks for the manually maintained limits and floors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calibrant.functions.numbers import sum_where, total, within_limits
from calibrant.operators.joins import effective_date_join
from calibrant.operators.ordered import in_sequence
from calibrant.operators.shaping import single_row_df, explode_variants, union_all
from calibrant.plans.models.audit import (
    MAGNITUDES,
    PROCEDURE_VERSION,
    aggregate_max_limits,
)
from calibrant.plans.models.certificates import filter_accepted


def limits_by_version(
    parsed_df: DataFrame, limits: DataFrame, baseline: str = PROCEDURE_VERSION
) -> DataFrame:
    """Compare each procedure version with ``baseline``, evaluating distinct readings rather than every certificate."""
    all_magnitudes = F.explode(F.lit(list(MAGNITUDES))).alias("magnitude")
    versioned_limits = limits.filter(F.col("procedure_version").isNotNull())
    padded_limits = union_all(
        [versioned_limits, versioned_limits.select("procedure_version", all_magnitudes)]
    )
    bounds = F.struct("lower_limit", "upper_limit")
    baseline_bounds = F.max(
        F.when(F.col("procedure_version") == baseline, bounds)
    ).over(Window.partitionBy("magnitude"))
    versions = aggregate_max_limits(
        padded_limits, "procedure_version", "magnitude"
    ).withColumn("in_force", baseline_bounds)

    per_magnitude = explode_variants(
        "magnitude",
        {name: {"reading": F.col(column)} for name, column in MAGNITUDES.items()},
    )
    readings = (
        filter_accepted(parsed_df)
        .select(per_magnitude)
        .groupBy("magnitude", "reading")
        .count()
    )
    placeholders = single_row_df(parsed_df.sparkSession).select(all_magnitudes)

    passes = within_limits(F.col("reading"), F.col("lower_limit"), F.col("upper_limit"))
    passes_baseline = within_limits(
        F.col("reading"), F.col("in_force.lower_limit"), F.col("in_force.upper_limit")
    )
    return (
        union_all([readings, placeholders])
        .join(versions, "magnitude")
        .groupBy("procedure_version", "magnitude", "lower_limit", "upper_limit")
        .agg(
            sum_where("count", passes).alias("passed"),
            sum_where("count", ~passes).alias("failed"),
            sum_where("count", passes_baseline & ~passes).alias("newly_failed"),
            sum_where("count", passes & ~passes_baseline).alias("newly_passed"),
        )
    )


def check_floor_coverage(floors: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Find gaps and overlaps in floor validity periods, using a running count of active periods at each boundary."""
    deltas = {
        "opens": {"day": F.col("valid_from"), "change": F.lit(1)},
        "closes": {"day": F.date_add("valid_to", 1), "change": F.lit(-1)},
    }
    changes = (
        floors.filter(F.col("valid_from") <= F.col("valid_to"))
        .select(explode_variants("edge", deltas))
        .groupBy("day")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )
    problem_ranges = (
        in_sequence(changes, [], ["day"], weight="change", carry=["day"])
        .select(
            F.col("previous.day").alias("from_day"),
            F.date_sub("day", 1).alias("to_day"),
            (F.col("position") - F.col("change")).alias("periods"),
        )
        .filter(F.col("from_day").isNotNull() & (F.col("periods") != 1))
    )
    daily_counts = filter_accepted(parsed_df).groupBy("calibration_date").count()
    affected_counts = effective_date_join(
        daily_counts, problem_ranges, "calibration_date", "from_day", "to_day"
    ).dropna(subset="from_day")
    return (
        union_all([problem_ranges, affected_counts])
        .withColumn(
            "problem", F.when(F.col("periods") == 0, "gap").otherwise("overlap")
        )
        .groupBy(*problem_ranges.columns, "problem")
        .agg(total("count").alias("certificates"))
    )
