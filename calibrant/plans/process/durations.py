"""Cycle time, on-time delivery and per-user workload metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.functions.numbers import sum_where
from calibrant.functions.times import calendar_date, month_start
from calibrant.operators.quantiles import quantile, rank_values
from calibrant.operators.shaping import alias_columns
from calibrant.plans.models.milestones import STAGES

ALL_YEARS = "all"
DASHBOARD_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def cycle_time_summary(milestones: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize durations by priority and stage.

    Negative durations, caused by backdated events, are included in all statistics and also counted separately.
    """
    group_keys = ["priority_level", "stage"]
    durations = (
        milestones.filter(F.col("order_id").isNotNull())
        .join(orders, "order_id", "left")
        .unpivot("priority_level", list(STAGES), "stage", "days")
    )
    return (
        rank_values(durations, group_keys, F.col("days"))
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("order_count"),
            sum_where("copies", F.col("value") < 0).alias("negative_count"),
            (F.sum(F.col("value") * F.col("copies")) / F.sum("copies")).alias(
                "mean_days"
            ),
            quantile(0.5).alias("median_days"),
            quantile(0.9).alias("p90_days"),
            F.max("value").alias("max_days"),
        )
    )


def _explode_year_with_total(year: Column) -> Column:
    return F.explode(F.array(year.cast("string"), F.lit(ALL_YEARS)))


def approx_cycle_time_quantiles(milestones: DataFrame) -> DataFrame:
    """Estimate duration quantiles for each stage, per entry year and overall.

    Each task keeps a fixed-size sketch per year and stage; only the sketches are shuffled.
    """

    def summarize_stage(stage: str) -> Column:
        estimates = F.percentile_approx(
            stage, list(DASHBOARD_QUANTILES.values()), QUANTILE_ACCURACY
        )
        quantiles = {
            name: estimates[index] for index, name in enumerate(DASHBOARD_QUANTILES)
        }
        return F.struct(
            F.count(stage).alias("order_count"), *alias_columns(quantiles)
        ).alias(stage)

    return (
        milestones.dropna(subset=["order_id", "ts_entered"])
        .withColumn("entry_year", _explode_year_with_total(F.year("ts_entered")))
        .groupBy("entry_year")
        .agg(*map(summarize_stage, STAGES))
        .unpivot("entry_year", list(STAGES), "stage", "summary")
        .select("entry_year", "stage", "summary.*")
        .filter(F.col("order_count") > 0)
    )


def approx_orders_per_user(event_log: DataFrame) -> DataFrame:
    """Estimate each user's distinct order count, per year and overall.

    HyperLogLog sketches ignore duplicates, so the raw log needs no deduplication and the yearly
    sketches can be merged into a total.
    """
    yearly_sketches = (
        event_log.dropna(subset=["id_usuario", "id_orden", "created_at"])
        .groupBy("id_usuario", F.year("created_at").alias("year"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg("id_orden", SKETCH_BITS).alias("orders"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "event_year", _explode_year_with_total(F.col("year"))
        )
        .groupBy(F.col("id_usuario").cast("string").alias("user_id"), "event_year")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def promised_date_performance(
    orders: DataFrame, canceled_orders: DataFrame
) -> DataFrame:
    """Compute on-time delivery metrics by promised month and priority.

    Canceled orders are excluded. Undelivered orders are counted but do not affect the on-time rate.
    """
    days_late = F.datediff(calendar_date(F.col("delivered_at")), "promised_date")
    on_time_count = F.count_if(days_late <= 0)
    return (
        orders.filter(F.col("promised_date").isNotNull())
        .join(canceled_orders, "order_id", "left_anti")
        .groupBy(
            month_start(F.col("promised_date")).alias("month_start"), "priority_level"
        )
        .agg(
            on_time_count.alias("on_time"),
            F.count_if(days_late > 0).alias("late"),
            F.count_if(days_late.isNull()).alias("undelivered"),
            F.try_divide(on_time_count, F.count(days_late)).alias("on_time_rate"),
            F.avg(F.when(days_late > 0, days_late)).alias("mean_days_late"),
        )
    )
