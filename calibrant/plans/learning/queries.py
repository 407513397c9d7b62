"""Machine learning reports that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibrant.plans.documents import whole_texts
from calibrant.plans.learning import (
    extraction_errors,
    field_tagger,
    layouts,
    turnaround,
)
from calibrant.plans.models.catalog import Lab
from calibrant.sources.schemas import LABELS, LEDGER, TEXTS
from calibrant.storage import materialize


def predict_extraction_errors(
    spark: SparkSession,
    data_dir: str,
    bench_heading: str = extraction_errors.BENCH_HEADING_PATTERN,
) -> DataFrame:
    """Predict the error probability of each accepted extraction, training on labelled files from before 2025."""
    lab = Lab.open(spark, data_dir)
    tables = (lab["stg_pdf__parsed"], lab[TEXTS], lab[LABELS])
    return extraction_errors.predict_extraction_errors(
        *tables, bench_heading=bench_heading
    )


def predict_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days from order entry to certificate upload, training on orders entered before 2025."""
    lab = Lab.open(spark, data_dir)
    return turnaround.predict_turnaround(
        lab["stg_orders"],
        lab["int_orders_pivoted"],
        lab["stg_customer_instruments"],
        lab["stg_models"],
    )


def cluster_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster certificate layouts into families and report their rejected, incomplete and label error rates."""
    lab = Lab.open(spark, data_dir)
    return layouts.cluster_layouts(lab[TEXTS], lab["stg_pdf__parsed"], lab[LABELS])
