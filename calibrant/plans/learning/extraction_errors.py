"""Predict which accepted extractions are likely to be wrong, using a model trained on the labels."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.functions.text import normalize_text
from calibrant.functions.times import instant
from calibrant.operators.joins import lookup_join
from calibrant.operators.shaping import alias_columns, single_row_df, union_all
from calibrant.operators.spreading import repartition_small_input
from calibrant.plans.evaluation.grounding import (
    GROUNDED_FIELDS,
    GROUNDED_TEXT_FIELDS,
    field_occurs_in_text,
)
from calibrant.plans.learning import TEST_PERIOD_START
from calibrant.plans.models.accuracy import LABELLED_FIELDS
from calibrant.plans.models.certificates import filter_accepted
from calibrant.storage import materialize

# Regexes for the caption of each labelled field on a certificate, in Spanish or English.
CAPTION_PATTERNS = {
    "serial_number": "seri[ae]",
    "nominal_temperature_c": "temperatur",
    "nominal_humidity_pct": "hum[ei]d",
}
# Matches the heading above the measurement standard, whose serial number LLMs mistake for the instrument's.
BENCH_HEADING_PATTERN = r"(?m)^(?:patr[oó]n|(?:bench|reference|measurement) standard)"
# L2 regularization strength, in units of training files. Keeps a rare feature from dominating the prediction.
PRIOR_WEIGHT = 1.0


def _build_text_features(bench_heading: str) -> dict[str, Column]:
    """Build boolean features from the ``lowered`` text for layout, caption presence, value presence and position."""
    text = F.col("lowered")
    # A serial number must fill a whole cell above the bench heading, and an ambient reading must precede its uncertainty.
    cells = F.split(F.split(text, bench_heading, 2)[0], r" *+[:|\n] *+")
    readings = F.array_join(
        F.regexp_extract_all(text, F.lit(r"(?<![0-9.,])[0-9.,]++ *+±"), 0), " "
    )
    features = {
        "has_text": F.length(text) > 0,
        "has_torn_values": text.contains(":\n"),
        "has_grid": text.contains("|"),
    }
    for field in GROUNDED_FIELDS:
        features[f"{field}_in_text"] = field_occurs_in_text(text, field)
    for field, caption in CAPTION_PATTERNS.items():
        features[f"{field}_announced"] = text.rlike(rf"{caption}[^:|\n]{{0,12}}+[:|\n]")
        features[f"{field}_in_place"] = (
            F.array_contains(cells, normalize_text(F.col(field)))
            if field in GROUNDED_TEXT_FIELDS
            else field_occurs_in_text(readings, field) & (F.col(field) >= 0)
        )
    return features


def _build_risk_features() -> list[Column]:
    """Build per-file risk features from the parsed response and the ``_build_text_features`` columns.

    Each feature group also gets an any-field indicator, which can be learned from only a few errors.
    """

    def is_true(name: str) -> Column:
        return F.col(name).eqNullSafe(True)

    feature_groups = [
        [F.isnull(field) & is_true(f"{field}_announced") for field in CAPTION_PATTERNS],
        [
            F.isnotnull(field) & ~is_true(f"{field}_in_text")
            for field in GROUNDED_FIELDS
        ],
        [
            F.isnotnull(field) & ~is_true(f"{field}_in_place")
            for field in CAPTION_PATTERNS
        ],
    ]
    looks_swapped = (
        F.col("nominal_temperature_c") >= F.col("nominal_humidity_pct")
    ).eqNullSafe(True)
    layout_features = map(is_true, ["has_text", "has_torn_values", "has_grid"])
    return [
        looks_swapped,
        *layout_features,
        *(
            feature
            for group in feature_groups
            for feature in (*group, F.greatest(*group))
        ),
    ]


def with_risk_features(
    certificates: DataFrame,
    texts: DataFrame,
    bench_heading: str = BENCH_HEADING_PATTERN,
) -> DataFrame:
    """Add ``signs``, a binary feature array derived from each certificate's response and full texts."""
    text_features = _build_text_features(bench_heading)
    lowercase_texts = repartition_small_input(texts).select(
        "pdf_filename", F.lower("raw_text").alias("lowered")
    )
    features_by_file = (
        lookup_join(lowercase_texts, certificates, "pdf_filename", "inner")
        .select("pdf_filename", *alias_columns(text_features))
        .groupBy("pdf_filename")
        .agg(*(F.bool_or(name).alias(name) for name in text_features))
    )
    feature_array = (
        F.array(*_build_risk_features()).cast("array<double>").alias("signs")
    )
    return certificates.join(features_by_file, "pdf_filename", "left").select(
        *certificates.columns, feature_array
    )


def fit_risk_model(training_data: DataFrame, num_features: int) -> Column:
    """Fit a logistic regression of ``has_error`` on ``signs`` and return the error probability as a column expression.

    The features are binary, so training uses distinct feature vectors weighted by count, regardless of the
    number of files. A pseudo-count of 0.5 is added per class so the fit also works without any labels.
    """
    weighted_vectors = training_data.groupBy("signs", "has_error").agg(
        F.count("*").cast("double").alias("weight")
    )
    prior = single_row_df(training_data.sparkSession).select(
        F.array_repeat(F.lit(0.0), num_features).alias("signs"),
        F.explode(F.lit([False, True])).alias("has_error"),
        F.lit(0.5).alias("weight"),
    )
    examples = materialize(union_all([weighted_vectors, prior]))
    estimator = LogisticRegression(
        weightCol="weight",
        standardization=False,
        regParam=PRIOR_WEIGHT / examples.agg(F.sum("weight")).first()[0],
    )
    model = estimator.fit(
        examples.withColumns(
            {
                "features": array_to_vector("signs"),
                "label": F.col("has_error").cast("int"),
            }
        )
    )
    log_odds = model.intercept + sum(
        F.col("signs")[i] * float(coef) for i, coef in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-log_odds))


def predict_extraction_errors(
    parsed: DataFrame,
    texts: DataFrame,
    labels: DataFrame,
    test_start: datetime = TEST_PERIOD_START,
    bench_heading: str = BENCH_HEADING_PATTERN,
) -> DataFrame:
    """Score every accepted file. Labels of files from ``test_start`` onward are reported but held out from training."""
    certificates = materialize(filter_accepted(parsed))
    has_error = F.greatest(*(field.is_missed() for field in LABELLED_FIELDS.values()))
    labelled_by_file = lookup_join(
        labels, certificates, "pdf_filename", "inner"
    ).groupBy("pdf_filename")
    data_split = (
        F.when(F.col("has_error").isNull(), "unlabelled")
        .when(F.col("file_timestamp") < instant(test_start), "train")
        .otherwise("test")
    )
    dataset = materialize(
        with_risk_features(certificates, texts, bench_heading)
        .join(
            labelled_by_file.agg(F.bool_or(has_error).alias("has_error")),
            "pdf_filename",
            "left",
        )
        .select("pdf_filename", data_split.alias("data_split"), "has_error", "signs")
    )
    risk = fit_risk_model(
        dataset.filter(F.col("data_split") == "train"), len(_build_risk_features())
    )
    return dataset.withColumn("risk", risk).drop("signs")
