"""Simulate a job on the tables in a data directory and return its stored output.

The directory is never modified: the job writes to a new warehouse in the cluster's shared directory,
seeded with the input tables. A fixed clock, the plain PDF decoder and an offline model stub make
simulations deterministic and free of model costs.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from calibrant.adapters.decoders import decode_plain_pdf
from calibrant.functions.replies import ERRORS
from calibrant.functions.times import calendar_date
from calibrant.jobs import (
    build,
    documents,
    intake,
    merging,
    publishing,
    reissues,
    reviews,
    trials,
)
from calibrant.operators.decoding import Decoder
from calibrant.operators.joins import lookup_join, restrict_to_batch
from calibrant.operators.shaping import union_all
from calibrant.operators.snapshots import (
    INGESTED_AT_COLUMN,
    classify_changes,
    split_latest_load,
)
from calibrant.plans.compliance.as_of import get_sources_as_of
from calibrant.plans.compliance.findings import audit_findings
from calibrant.plans.models.catalog import Lab
from calibrant.plans.models.certificates import (
    parse_replies,
    stg_pdf__parsed,
    with_response_fields,
)
from calibrant.plans.models.settings import load_settings
from calibrant.sources.schemas import (
    FILES,
    LABELS,
    LEDGER,
    ORDERS,
    STATE_CHANGES,
    TRIALS,
)
from calibrant.sources.warehouse import open_sources, open_workspace

SIMULATION_TIME = datetime(2026, 6, 2)
STUB_CANDIDATES = ()


def sync_documents(
    spark: SparkSession, data_dir: str, decoder: Decoder = decode_plain_pdf
) -> DataFrame:
    """Run the daily document job and return the text rows appended for new files."""
    target = open_workspace(spark, data_dir, without=[FILES])
    documents.sync_documents(open_sources(spark, data_dir)[FILES], target, decoder)
    return target.texts.without_initial().read()


def apply_manual_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the labels as review answers and return each file's resulting values, status and failed rules."""
    target = open_workspace(spark, data_dir)
    return reviews.apply_manual_reviews(target, target[LABELS])


def publish_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish all sources and models to the catalog, persisted at ``target`` if given. Return the data dictionary."""
    return publishing.publish_warehouse(open_workspace(spark, data_dir, target))


def refresh_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest load to the milestones built from earlier loads and return them with their change type."""
    target = open_workspace(spark, data_dir)
    milestones = merging.live_milestones(target)
    earlier_loads, latest_load = split_latest_load(target[STATE_CHANGES])
    milestones.apply(earlier_loads)
    before = milestones.table.read()
    milestones.apply(latest_load)
    return classify_changes(before, milestones.table.read(), "order_id")


def findings_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the first load day's audit, then the current one. Return each failure as new, open or resolved."""
    target = open_workspace(spark, data_dir)
    lab = Lab(target)
    first_day = lab[ORDERS].agg(calendar_date(F.min(INGESTED_AT_COLUMN))).first()[0]
    for run, snapshot in {
        "first load day": Lab(get_sources_as_of(target, first_day), lab.settings),
        "all loads": lab,
    }.items():
        register = merging.register_findings(
            audit_findings(snapshot.audit_evidence()), target, run
        )
    return register.select("pdf_filename", "rule_name", "order_id", "status")
