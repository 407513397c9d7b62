"""Extraction quality reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from calibrant.plans.evaluation import grounding, monitoring, scoring
from calibrant.plans.models.catalog import Lab
from calibrant.sources.schemas import LABELS, LEDGER, LIMITS, TEXTS, TRIALS


def accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field accuracy for the production model and each candidate model."""
    lab = Lab.open(spark, data_dir)
    return scoring.accuracy_summary(
        lab[LABELS], lab[LEDGER], lab[TRIALS], lab.settings.id_format
    )


def accuracy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each accuracy to show its sampling uncertainty."""
    return scoring.accuracy_intervals(accuracy_summary(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down labelled files by triage status and error class: correct, all missing, wrong value or some missing."""
    lab = Lab.open(spark, data_dir)
    return scoring.error_breakdown(lab[LABELS], lab["stg_pdf__parsed"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate models pairwise on the same labels using McNemar's statistic."""
    lab = Lab.open(spark, data_dir)
    return scoring.compare_models(lab[LABELS], lab[TRIALS], lab.settings.id_format)


def verdict_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the audit's false positives and false negatives caused by extraction errors."""
    lab = Lab.open(spark, data_dir)
    tables = [
        lab[name]
        for name in (
            LABELS,
            "stg_pdf__parsed",
            "stg_orders",
            "stg_customer_instruments",
            LIMITS,
        )
    ]
    return scoring.verdict_reliability(*tables, lab.settings.procedure_version)


def strict_id_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage replies requiring four-digit order numbers, and flag files rejected only by this rule."""
    return monitoring.strict_id_triage(Lab.open(spark, data_dir)[LEDGER])


def triage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report triage status counts and mean processing latency by extraction month."""
    lab = Lab.open(spark, data_dir)
    return monitoring.triage_trend(lab[LEDGER], lab.settings.id_format)


def ungrounded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted values that do not appear in their source document and are likely hallucinated."""
    lab = Lab.open(spark, data_dir)
    return grounding.ungrounded_values(lab["stg_pdf__parsed"], lab[TEXTS])


def model_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's majority value across candidate models, flagging files where a field has none."""
    lab = Lab.open(spark, data_dir)
    return monitoring.model_consensus(lab[TRIALS], lab.settings.id_format)


def ambient_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-house ambient readings that are outliers for their month, likely misprints or extraction errors."""
    lab = Lab.open(spark, data_dir)
    return monitoring.ambient_outliers(lab["stg_pdf__parsed"], lab["stg_orders"])


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic sample of unlabelled files to label next, stratified by triage status."""
    lab = Lab.open(spark, data_dir)
    return monitoring.spot_check_sample(lab["stg_pdf__parsed"], lab[LABELS])
