"""Extraction quality checks that do not require ground-truth labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibrant.functions.replies import OK, STATUSES, classify_response
from calibrant.functions.text import normalize_text
from calibrant.functions.times import SECONDS_PER_HOUR, elapsed_seconds, month_start
from calibrant.operators.joins import lookup_join, filter_pending, restrict_to_batch
from calibrant.operators.quantiles import quantile, rank_values
from calibrant.operators.shaping import explode_variants
from calibrant.plans.models.audit import MAGNITUDES
from calibrant.plans.models.certificates import (
    CERTIFICATE_ID_PATTERN,
    FOUR_DIGIT_CERTIFICATE_ID_PATTERN,
    filter_accepted,
    is_incomplete,
    parse_replies,
)
from calibrant.storage import materialize

CONSENSUS_FIELDS = (
    "order_id",
    "serial_number",
    "calibration_date",
    *MAGNITUDES.values(),
)
# Scale factor and standard threshold for the Iglewicz-Hoaglin modified z-score.
MAD_TO_Z = 0.6745
OUTLIER_Z_THRESHOLD = 3.5
SAMPLE_PER_STATUS = 30


def strict_id_triage(ledger: DataFrame) -> DataFrame:
    """Triage replies, requiring four-digit order numbers.

    ``is_outgrown`` flags files whose status would differ if longer order numbers were allowed.
    """
    default_status = classify_response(
        F.col("has_json"),
        F.col("raw_certificate_id"),
        F.col("is_truncated"),
        CERTIFICATE_ID_PATTERN,
    )
    return parse_replies(ledger, FOUR_DIGIT_CERTIFICATE_ID_PATTERN).select(
        "pdf_filename",
        "certificate_id",
        "order_id",
        "ai_status",
        (F.col("ai_status") != default_status).alias("is_outgrown"),
    )


def triage_trend(
    ledger: DataFrame, id_format: str = CERTIFICATE_ID_PATTERN
) -> DataFrame:
    """Aggregate triage status counts and mean processing latency by month.

    ``ok_incomplete`` counts accepted replies with a missing field, which the triage status does not show.
    """
    wait_seconds = elapsed_seconds(F.col("file_timestamp"), F.col("_processed_at"))
    return (
        parse_replies(ledger, id_format)
        .groupBy(month_start(F.col("_processed_at")).alias("month_start"))
        .agg(
            F.count("*").alias("file_count"),
            *(
                F.count_if(F.col("ai_status") == status).alias(status.lower())
                for status in STATUSES
            ),
            F.count_if((F.col("ai_status") == OK) & is_incomplete()).alias(
                "ok_incomplete"
            ),
            (F.avg(wait_seconds) / SECONDS_PER_HOUR).alias("mean_wait_hours"),
        )
    )


def model_consensus(
    trials: DataFrame, id_format: str = CERTIFICATE_ID_PATTERN
) -> DataFrame:
    """Select each file's field values by majority vote across models.

    A value must appear in more than half of the accepted replies, including those where the field is null.
    """
    is_accepted = F.col("ai_status") == OK
    predictions = parse_replies(trials, id_format).withColumn(
        "serial_number", normalize_text(F.col("serial_number"))
    )
    # The grouping sets produce a total per file and a count for each value of each field.
    vote_counts = predictions.groupingSets(
        [["pdf_filename"], *(["pdf_filename", field] for field in CONSENSUS_FIELDS)],
        "pdf_filename",
        *CONSENSUS_FIELDS,
    ).agg(F.count("*").alias("replies"), F.count_if(is_accepted).alias("votes"))
    total_votes = F.max("votes")

    def get_majority_value(field: str) -> Column:
        votes = F.when(F.isnotnull(field), F.col("votes"))
        return F.when(F.max(votes) * 2 > total_votes, F.max_by(field, votes)).alias(
            field
        )

    return (
        vote_counts.groupBy("pdf_filename")
        .agg(
            F.max("replies").alias("replies"),
            total_votes.alias("voters"),
            *map(get_majority_value, CONSENSUS_FIELDS),
        )
        .withColumn("needs_review", F.greatest(*map(F.isnull, CONSENSUS_FIELDS)))
    )


def ambient_outliers(parsed: DataFrame, orders: DataFrame) -> DataFrame:
    """Detect outliers among in-house ambient readings using the modified z-score.

    The score uses the monthly median and median absolute deviation (MAD), which are robust to outliers.
    """
    in_house = restrict_to_batch(
        filter_accepted(parsed),
        orders.filter(~F.col("is_onsite_calibration")),
        "order_id",
    )
    per_magnitude = explode_variants(
        "magnitude",
        {name: {"reading": F.col(column)} for name, column in MAGNITUDES.items()},
    )
    month = month_start(F.col("calibration_date")).alias("month")
    readings = materialize(
        in_house.select("pdf_filename", month, per_magnitude).dropna()
    )

    group_keys = ["magnitude", "month"]

    def with_median(df: DataFrame, value: Column, name: str) -> DataFrame:
        return lookup_join(
            df,
            rank_values(df, group_keys, value)
            .groupBy(*group_keys)
            .agg(quantile(0.5).alias(name)),
            group_keys,
        )

    residual = F.col("reading") - F.col("month_median")
    readings_with_mad = with_median(
        with_median(readings, F.col("reading"), "month_median"),
        F.abs(residual),
        "deviation",
    )
    scored = readings_with_mad.withColumn(
        "score", F.try_divide(MAD_TO_Z * residual, "deviation")
    )
    return scored.filter(F.abs("score") > OUTLIER_Z_THRESHOLD).drop(
        "month", "deviation"
    )


def spot_check_sample(
    parsed: DataFrame, labels: DataFrame, per_status: int = SAMPLE_PER_STATUS
) -> DataFrame:
    """Sample unlabelled files deterministically by filename hash, stratified by triage status.

    Each task shuffles only its local top rows, so a full stratum never lands in a single partition.
    """
    unlabelled = filter_pending(
        parsed, labels.select("pdf_filename").distinct(), "pdf_filename"
    )
    population = materialize(unlabelled.select("pdf_filename", "ai_status"))
    sample_rank = F.row_number().over(
        Window.partitionBy("ai_status").orderBy(F.sha2("pdf_filename", 256))
    )
    sample = population.withColumn("draw_no", sample_rank).filter(
        F.col("draw_no") <= per_status
    )
    stratum_sizes = population.groupBy("ai_status").agg(
        F.count("*").alias("stratum_size")
    )
    return lookup_join(sample, stratum_sizes, "ai_status").withColumn(
        "weight", F.col("stratum_size") / F.least("stratum_size", F.lit(per_status))
    )
