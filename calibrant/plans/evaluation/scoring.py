"""Score models against manually labelled ground truth."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.functions import rules
from calibrant.functions.numbers import sum_where
from calibrant.functions.replies import OK
from calibrant.operators.joins import attach_parameters, lookup_join
from calibrant.operators.shaping import (
    alias_columns,
    single_row_df,
    explode_variants,
    union_all,
)
from calibrant.plans.compliance.reconciliation import with_registered_serials
from calibrant.plans.models.accuracy import LABELLED_FIELDS, join_predictions_to_labels
from calibrant.plans.models.audit import PROCEDURE_VERSION, attach_limits
from calibrant.plans.models.certificates import (
    CERTIFICATE_ID_PATTERN,
    filter_accepted,
    parse_replies,
)

LEDGER_LABEL = "ledger"
LABEL_COLUMNS = ("pdf_filename", *(field.label for field in LABELLED_FIELDS.values()))
RESAMPLES = 20_000
INTERVAL_PERCENTILES = (2.5, 97.5)


def _join_labels_to_replies(
    labels: DataFrame, replies: DataFrame, id_format: str
) -> DataFrame:
    """Join each distinct label, weighted by its ``count``, to the accepted replies for its file."""
    parsed = filter_accepted(parse_replies(replies, id_format))
    return lookup_join(
        labels.groupBy(*LABEL_COLUMNS).count(), parsed, "pdf_filename", "inner"
    )


def accuracy_summary(
    labels: DataFrame,
    ledger: DataFrame,
    trials: DataFrame,
    id_format: str = CERTIFICATE_ID_PATTERN,
) -> DataFrame:
    """Compute accuracy per model and field.

    Only matches are counted and all other label rows are misses, which avoids cross joining labels with models.
    """
    reply_columns = ("pdf_filename", "is_truncated", "llm_raw_response")
    production_model = F.lit(LEDGER_LABEL).alias("model_label")
    trial_model = F.concat(F.lit("trial:"), "model_name").alias("model_label")
    replies = union_all(
        [
            ledger.select(production_model, *reply_columns),
            trials.select(trial_model, *reply_columns),
        ]
    )
    all_models = [
        single_row_df(labels.sparkSession).select(production_model),
        trials.select(trial_model),
    ]
    match_counts = (
        union_all([_join_labels_to_replies(labels, replies, id_format), *all_models])
        .groupBy("model_label")
        .agg(
            *(
                sum_where("count", field.matches()).alias(field.flag)
                for field in LABELLED_FIELDS.values()
            )
        )
    )
    non_null_counts = (
        F.count(field.label).alias(field.label) for field in LABELLED_FIELDS.values()
    )
    totals = labels.agg(F.count("*").alias("label_rows"), *non_null_counts)
    field_metrics = {
        name: {
            "label_rows": F.col("label_rows"),
            "matches": F.col(field.flag),
            "accuracy": F.try_divide(field.flag, "label_rows"),
            "filled_rows": F.col(field.label),
            "filled_accuracy": F.try_divide(field.flag, field.label),
        }
        for name, field in LABELLED_FIELDS.items()
    }
    return attach_parameters(match_counts, totals).select(
        "model_label", explode_variants("field_name", field_metrics)
    )


def accuracy_intervals(
    summary: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute bootstrap confidence intervals for the accuracies from ``accuracy_summary``.

    The number of matches among n label rows sampled with replacement is exactly binomial, so each
    resample is a single draw from that distribution and the labels do not need to be rescanned.
    """

    def compute_interval(label_rows: int, accuracy: float | None) -> list[float | None]:
        if not label_rows:
            return [None, None]
        resampled = (
            np.random.default_rng(seed).binomial(label_rows, accuracy, resamples)
            / label_rows
        )
        return np.percentile(resampled, INTERVAL_PERCENTILES).tolist()

    def add_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = [
                compute_interval(row["label_rows"], row["accuracy"])
                for row in batch.to_pylist()
            ]
            ci_low, ci_high = (
                pa.array([pair[i] for pair in bounds], pa.float64()) for i in (0, 1)
            )
            yield batch.append_column("ci_low", ci_low).append_column(
                "ci_high", ci_high
            )

    return summary.select(
        "model_label", "field_name", "label_rows", "accuracy"
    ).mapInArrow(
        add_intervals,
        "model_label string, field_name string, label_rows bigint, accuracy double, ci_low double, ci_high double",
    )


def error_breakdown(labels: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count label rows by error class and triage status. Blank labels do not count as errors in this report."""
    fields = LABELLED_FIELDS.values()
    is_accepted = F.col("ai_status") == OK
    predictions = parsed.withColumns(
        {
            field.extracted: F.when(is_accepted, F.col(field.extracted))
            for field in fields
        }
    )
    error_class = (
        F.when(~F.greatest(*(field.is_missed() for field in fields)), "correct")
        .when(
            F.least(*(F.isnull(field.extracted) for field in fields)), "total_failure"
        )
        .when(
            F.greatest(
                *(field.is_missed() & F.isnotnull(field.extracted) for field in fields)
            ),
            "wrong_value",
        )
        .otherwise("partial_failure")
    )
    return (
        join_predictions_to_labels(labels, predictions)
        .groupBy(
            error_class.alias("error_class"),
            F.coalesce("ai_status", F.lit("NOT_EXTRACTED")).alias("ai_status"),
        )
        .agg(F.count("*").alias("label_rows"))
        .withColumn("share", F.col("label_rows") / labels.agg(F.count("*")).scalar())
    )


def compare_models(
    labels: DataFrame, trials: DataFrame, id_format: str = CERTIFICATE_ID_PATTERN
) -> DataFrame:
    """Compute the contingency table and McNemar's statistic for each model pair and field.

    Labels are pre-aggregated by the set of models that match them, so only a few rows are exploded into pairs.
    """
    match_flags = explode_variants(
        "field_name",
        {
            name: {"is_match": field.matches()}
            for name, field in LABELLED_FIELDS.items()
        },
    )
    counts_by_model_set = (
        _join_labels_to_replies(labels, trials, id_format)
        .select(*LABEL_COLUMNS, "count", "model_name", match_flags)
        .filter("is_match")
        .groupBy(*LABEL_COLUMNS, "count", "field_name")
        .agg(F.sort_array(F.collect_set("model_name")).alias("models"))
        .groupBy("field_name", "models")
        .agg(F.sum("count").alias("count"))
    )
    all_fields = single_row_df(labels.sparkSession).select(
        F.explode(F.lit(list(LABELLED_FIELDS))).alias("field_name")
    )
    first_matches, second_matches = (
        F.array_contains("models", F.col(model))
        for model in ("first_model", "second_model")
    )
    disagreements = F.col("only_first") + F.col("only_second")
    return (
        attach_parameters(
            union_all([counts_by_model_set, all_fields]),
            trials.agg(F.collect_set("model_name").alias("rivals")),
        )
        .withColumn("first_model", F.explode("rivals"))
        .withColumn(
            "second_model",
            F.explode(F.filter("rivals", lambda model: model > F.col("first_model"))),
        )
        .groupBy("first_model", "second_model", "field_name")
        .agg(
            sum_where("count", first_matches & second_matches).alias("both_match"),
            sum_where("count", first_matches & ~second_matches).alias("only_first"),
            sum_where("count", second_matches & ~first_matches).alias("only_second"),
        )
        .withColumns(
            {
                "neither": labels.agg(F.count("*")).scalar()
                - F.col("both_match")
                - disagreements,
                "mcnemar": F.try_divide(
                    (F.col("only_first") - F.col("only_second")) ** 2, disagreements
                ),
            }
        )
    )


def verdict_reliability(
    labels: DataFrame,
    parsed: DataFrame,
    orders: DataFrame,
    instruments: DataFrame,
    limits: DataFrame,
    version: str = PROCEDURE_VERSION,
) -> DataFrame:
    """Compute a confusion matrix for each of the serial, temperature and humidity rules.

    Each rule is evaluated on both the extracted value and the label of every labelled, accepted file.
    """
    # Map each rule to the labelled field it validates and its reference columns.
    rule_inputs = {
        rules.is_serial_synchronized: ("serial", ["registered_serial_number"]),
        rules.is_temp_within_limits: (
            "temperature",
            ["temperature_lower", "temperature_upper"],
        ),
        rules.is_humidity_within_limits: (
            "humidity",
            ["humidity_lower", "humidity_upper"],
        ),
    }
    confusion_matrices: dict[str, Column] = {}
    for rule, (name, reference_columns) in rule_inputs.items():
        field = LABELLED_FIELDS[name]
        extracted_passes = rule(F.col(field.extracted), *map(F.col, reference_columns))
        label_passes = F.when(
            F.isnotnull(field.label),
            rule(F.col(field.label), *map(F.col, reference_columns)),
        )
        counts = {
            "both_pass": F.count_if(extracted_passes & label_passes),
            "both_fail": F.count_if(~extracted_passes & ~label_passes),
            "false_alarms": F.count_if(~extracted_passes & label_passes),
            "hidden_violations": F.count_if(extracted_passes & ~label_passes),
        }
        confusion_matrices[rule.__name__] = F.struct(*alias_columns(counts))

    labelled = lookup_join(labels, filter_accepted(parsed), "pdf_filename", "inner")
    enriched = attach_limits(
        lookup_join(labelled, with_registered_serials(orders, instruments), "order_id"),
        limits,
        version,
    )
    return (
        enriched.agg(*alias_columns(confusion_matrices))
        .unpivot([], list(confusion_matrices), "rule_name", "tally")
        .select("rule_name", "tally.*")
    )
