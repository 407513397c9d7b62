"""Reconcile certificates with orders to find missing, duplicate, mismatched and orphaned certificates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibrant.functions import rules
from calibrant.functions.replies import OK
from calibrant.functions.text import normalize_text
from calibrant.functions.times import calendar_date
from calibrant.operators.joins import lookup_join, filter_pending
from calibrant.operators.shaping import union_all
from calibrant.plans.models.certificates import filter_accepted
from calibrant.plans.models.records import filter_audited_instruments
from calibrant.storage import materialize


def certificate_coverage(
    parsed: DataFrame, orders: DataFrame, canceled: DataFrame
) -> DataFrame:
    """Classify the certificate coverage of each order id with a union and a single aggregation.

    Ids are compared as strings, so 0997 does not match 997.
    """
    is_accepted = F.col("ai_status") == OK
    order_refs = union_all(
        [
            parsed.select("order_id", "ai_status"),
            orders.select(
                "order_id", F.col("certified_at").isNotNull().alias("is_certified")
            ),
            canceled.select("order_id", F.lit(True).alias("is_canceled")),
        ]
    )
    accepted_files = F.count_if(is_accepted)
    held_files = F.count_if(~is_accepted)
    coverage = (
        F.when(F.count("is_certified") == 0, "orphan")
        .when(accepted_files > 0, "audited")
        .when(held_files > 0, "in_review")
        .when(F.bool_or("is_certified"), "missing")
        .otherwise("not_due")
    )
    return (
        order_refs.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            accepted_files.alias("accepted_files"),
            held_files.alias("held_files"),
            coverage.alias("coverage"),
            (F.count("is_canceled") > 0).alias("is_canceled"),
        )
        .filter(
            (F.col("coverage") != "orphan")
            | (F.col("accepted_files") + F.col("held_files") > 0)
        )
    )


def conflicting_certificates(parsed: DataFrame) -> DataFrame:
    """Flag conflicting field values in orders with multiple accepted certificates. Nulls are ignored."""
    compared_fields = {
        "serials": normalize_text(F.col("serial_number")),
        "dates": F.col("calibration_date"),
        "temperatures": F.col("nominal_temperature_c"),
        "humidities": F.col("nominal_humidity_pct"),
    }
    return (
        filter_accepted(parsed)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("file_count"),
            F.max(F.struct("file_timestamp", "pdf_filename"))["pdf_filename"].alias(
                "latest_file"
            ),
            *(
                F.count_distinct(value).alias(name)
                for name, value in compared_fields.items()
            ),
        )
        .filter(F.col("file_count") > 1)
        .withColumn("has_conflict", F.greatest(*compared_fields) > 1)
    )


def with_registered_serials(orders: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each order with its instrument's ``registered_serial_number``, or null if the instrument is not audited."""
    serials = filter_audited_instruments(instruments).select(
        "instrument_id",
        F.col("serial_number").alias("registered_serial_number"),
        F.lit(True).alias("has_instrument"),
    )
    known_orders = orders.select(
        "order_id", "instrument_id", "calibrated_at", F.lit(True).alias("has_order")
    )
    return lookup_join(known_orders, serials, "instrument_id")


def mismatch_causes(
    parsed: DataFrame, orders: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Diagnose serial number and date mismatches between accepted certificates and their orders.

    A small ``edit_distance`` or ``day_offset`` suggests a typo; a large one suggests the wrong record.
    """
    extracted_serial = F.col("serial_number")
    registered_serial = F.col("registered_serial_number")
    serials_match = rules.is_serial_synchronized(extracted_serial, registered_serial)
    dates_match = rules.is_date_synchronized(
        F.col("calibration_date"), F.col("calibrated_at")
    )
    cause = (
        F.when(F.col("has_order").isNull(), "no_order")
        .when(F.col("has_instrument").isNull(), "no_instrument")
        .when(extracted_serial.isNull() | registered_serial.isNull(), "missing_serial")
        .when(~serials_match, "different")
    )
    return (
        lookup_join(
            filter_accepted(parsed),
            with_registered_serials(orders, instruments),
            "order_id",
        )
        .filter(~(serials_match & dates_match))
        .select(
            "pdf_filename",
            "order_id",
            cause.alias("serial_cause"),
            F.levenshtein(
                normalize_text(extracted_serial), normalize_text(registered_serial)
            ).alias("edit_distance"),
            F.datediff("calibration_date", calendar_date(F.col("calibrated_at"))).alias(
                "day_offset"
            ),
        )
    )


def _normalized_serial() -> Column:
    return F.nullif(normalize_text(F.col("serial_number")), F.lit("")).alias("serial")


def _get_calibrations(orders: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the ``serial``, ``day`` and numeric ``order_id`` of each order, dropping rows with nulls."""
    day = calendar_date(F.col("calibrated_at")).alias("day")
    orders_with_instruments = lookup_join(orders, instruments, "instrument_id", "inner")
    return orders_with_instruments.select(
        _normalized_serial(), day, F.col("order_id").cast("long")
    ).dropna()


def misfiled_certificates(
    parsed: DataFrame, orders: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Find accepted certificates whose serial and date uniquely match an order other than the one they reference.

    A misread order id that is still well formed passes triage, and the certificate is then audited
    against another order's records. Leading zeros are ignored when comparing order ids.
    """
    unique_calibrations = (
        _get_calibrations(orders, instruments)
        .groupBy("serial", "day")
        .agg(
            F.min("order_id").cast("string").alias("likely_order_id"),
            F.count("*").alias("orders"),
        )
        .filter(F.col("orders") == 1)
    )
    certificates = filter_accepted(parsed).select(
        "*", _normalized_serial(), F.col("calibration_date").alias("day")
    )
    return (
        lookup_join(certificates, unique_calibrations, ["serial", "day"], "inner")
        .filter(
            F.regexp_replace("order_id", "^0+(?=.)", "") != F.col("likely_order_id")
        )
        .select(
            "pdf_filename",
            "order_id",
            "likely_order_id",
            "serial_number",
            "calibration_date",
        )
    )


def relink_certificates(
    parsed: DataFrame, orders: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Propose an order for each unmatched certificate, using the nearest calibration date for its serial.

    Placeholder serials such as "S/N" are shared by many certificates and orders, so a direct join
    would explode the row count. Instead, both sides are aggregated to one row per serial and day,
    and a window finds the nearest calibration before or after each certificate's date.
    """
    unmatched = materialize(
        filter_pending(parsed, orders, "order_id").select(
            "pdf_filename",
            "ai_status",
            _normalized_serial(),
            F.col("calibration_date").alias("day"),
        )
    )
    serial_days = (
        union_all(
            [_get_calibrations(orders, instruments), unmatched.select("serial", "day")]
        )
        .dropna(subset=["serial", "day"])
        .groupBy("serial", "day")
        .agg(F.min("order_id").alias("order_id"), F.count("order_id").alias("orders"))
    )
    serial_window = Window.partitionBy("serial")

    def find_nearest_calibration(sort_order: Column) -> Column:
        calibration = F.when(F.col("orders") > 0, F.struct("day", "order_id"))
        nearest = F.last(calibration, ignorenulls=True).over(
            serial_window.orderBy(sort_order)
        )
        days_apart = F.abs(F.datediff("day", nearest["day"])).alias("days_apart")
        return F.when(
            nearest.isNotNull(),
            F.struct(days_apart, nearest["order_id"].alias("order_id")),
        )

    proposals = serial_days.select(
        "serial",
        "day",
        F.sum("orders").over(serial_window).alias("candidates"),
        F.least(
            find_nearest_calibration(F.asc("day")),
            find_nearest_calibration(F.desc("day")),
        ).alias("best"),
    )
    return lookup_join(unmatched, proposals, ["serial", "day"]).select(
        "pdf_filename",
        "ai_status",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.col("best.order_id").cast("string").alias("proposed_order_id"),
        "best.days_apart",
    )
