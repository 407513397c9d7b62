"""Calibration history and entity resolution for instruments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.functions.numbers import total
from calibrant.functions.text import normalize_text
from calibrant.functions.times import calendar_date
from calibrant.operators.components import connected_components
from calibrant.operators.joins import lookup_join
from calibrant.operators.ordered import in_sequence
from calibrant.operators.shaping import explode_variants
from calibrant.storage import materialize

# Maps each device identifier column to the column that scopes its uniqueness.
IDENTIFIER_SCOPES = {"serial_number": "model_id", "internal_id": "customer_id"}


def recalibration_intervals(orders: DataFrame) -> DataFrame:
    """Return one row per calibrated order, with the days since the instrument's previous calibration.

    Canceled orders are included. Timestamp ties are broken by order id.
    """
    calibrations = orders.select("order_id", "instrument_id", "calibrated_at").dropna()
    sort_keys = ["calibrated_at", F.col("order_id").cast("long")]
    days_between = F.datediff(
        calendar_date(F.col("calibrated_at")),
        calendar_date(F.col("previous.calibrated_at")),
    )
    return in_sequence(
        calibrations, ["instrument_id"], sort_keys, carry=["order_id", "calibrated_at"]
    ).select(
        *calibrations.columns,
        F.col("position").alias("calibration_no"),
        F.col("previous.order_id").alias("previous_order_id"),
        days_between.alias("days_since_previous"),
        (F.col("position") == F.col("group_size")).alias("is_latest"),
    )


def instrument_identity_groups(instruments: DataFrame, orders: DataFrame) -> DataFrame:
    """Group instrument records into devices using connected components over shared identifiers.

    Each record is linked only to the lowest id with the same identifier, which avoids all-pairs edges.
    """
    nodes = materialize(
        instruments.withColumn("node", F.col("instrument_id").cast("long"))
    )
    identifier_fields = {
        column: {"scope": F.col(scope), "mark": normalize_text(F.col(column))}
        for column, scope in IDENTIFIER_SCOPES.items()
    }
    # An identifier with no digits is a placeholder, such as "S/N".
    identifiers = (
        nodes.select("node", explode_variants("kind", identifier_fields))
        .dropna()
        .filter(F.col("mark").rlike("[0-9]"))
    )
    match_keys = ["kind", "scope", "mark"]
    match_groups = identifiers.groupBy(*match_keys).agg(
        F.min("node").alias("first"), F.count("*").alias("bearers")
    )
    edges = lookup_join(
        identifiers, match_groups.filter(F.col("bearers") > 1), match_keys, "inner"
    ).select("node", "first")

    order_counts = orders.groupBy(
        F.col("instrument_id").cast("long").alias("node")
    ).count()
    members = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .join(order_counts, "node", "left")
        .select(
            "instrument_id",
            F.coalesce("component", "node").cast("string").alias("group_id"),
            "count",
        )
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), total("count").alias("group_orders")
    )
    return lookup_join(members.drop("count"), group_stats, "group_id")
