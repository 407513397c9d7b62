"""Predict order turnaround time from historical orders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.functions.times import elapsed_days, instant
from calibrant.operators.joins import lookup_join
from calibrant.plans.learning import TEST_PERIOD_START
from calibrant.storage import materialize

# Categorical features known at order entry, coarsest first. Each maps to its prior weight: the number of training
# orders at which a level's observed effect is shrunk by half. High-cardinality factors need more shrinkage.
FACTORS = {
    "instrument_type_id": 1,
    "priority_level": 1,
    "is_onsite_calibration": 1,
    "entry_weekday": 10,
    "brand_id": 50,
    "model_id": 50,
    "customer_id": 50,
}


def predict_turnaround(
    orders: DataFrame,
    milestones: DataFrame,
    instruments: DataFrame,
    instrument_models: DataFrame,
    test_start: datetime = TEST_PERIOD_START,
) -> DataFrame:
    """Predict turnaround days with an additive model on the log scale, with one effect per factor.

    Each factor is fitted to the residuals of the previous factors with a single grouped mean, so it can
    have any cardinality. The log transform targets the median, which minimizes absolute error, and
    keeps a few long-delayed orders from skewing their group.
    """
    actual_days = elapsed_days(F.col("ts_entered"), F.col("ts_uploaded"))
    data_split = (
        F.when(actual_days.isNull(), "open")
        .when(F.col("ts_entered") < instant(test_start), "train")
        .otherwise("test")
    )
    entered_orders = orders.join(milestones.dropna(subset="ts_entered"), "order_id")
    dataset = materialize(
        lookup_join(
            entered_orders,
            lookup_join(instruments, instrument_models, "model_id"),
            "instrument_id",
        )
        .withColumns(
            {
                "actual_days": actual_days,
                "data_split": data_split,
                "entry_weekday": F.weekday("ts_entered"),
            }
        )
        .select("order_id", "data_split", "actual_days", *FACTORS)
    )

    is_training = F.col("data_split") == "train"
    log_days = F.log1p(F.greatest("actual_days", F.lit(0.0)))
    global_mean = dataset.filter(is_training).agg(F.avg(log_days)).first()[0] or 0.0
    fitted = dataset.withColumn("fit", F.lit(global_mean))
    for factor, prior_weight in FACTORS.items():
        effect = F.sum(log_days - F.col("fit")) / (F.count("*") + prior_weight)
        effects = materialize(
            fitted.filter(is_training).groupBy(factor).agg(effect.alias("effect"))
        )
        fitted = (
            lookup_join(fitted, effects, factor)
            .withColumn("fit", F.col("fit") + F.zeroifnull("effect"))
            .drop("effect")
        )
    predicted_days = F.greatest(F.expm1("fit"), F.lit(0.0)).alias("predicted_days")
    return fitted.select("order_id", "data_split", "actual_days", predicted_days)
