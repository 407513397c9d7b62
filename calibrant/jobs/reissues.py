"""Ingest certificates reissued under an existing filename, which the daily job skips."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.jobs.documents import FileSource, append_text
from calibrant.operators.decoding import Decoder
from calibrant.operators.joins import restrict_to_batch
from calibrant.plans.compliance.findings import (
    FAIL,
    aggregate_rule_outcomes,
    list_rules_with_outcome,
)
from calibrant.plans.documents.prompts import Extractor
from calibrant.plans.documents.tracking import replaced_files
from calibrant.plans.models.catalog import Lab
from calibrant.plans.models.certificates import stg_pdf__parsed
from calibrant.sources.files import scan_files
from calibrant.sources.warehouse import ANALYTICS, STAGING, Warehouse
from calibrant.storage import materialize

REPORT_SCHEMA = """
    pdf_filename string, old_status string, new_status string, old_order_id string, new_order_id string,
    old_failed_rules string, new_failed_rules string"""


def reaudit_replaced_files(
    source: FileSource,
    target: Warehouse,
    decoder: Decoder,
    extractor: Extractor,
    now: datetime | None = None,
) -> DataFrame:
    """Refresh the text, model response and audit results of each file modified since ingestion.

    Returns the old and new findings for the files completed in this run. Earlier texts are retained,
    and earlier responses are archived in ``superseded_replies``. Each step is written under the landing
    batch's tag, so a restart resumes incomplete batches first and never repeats a persisted model call.
    """
    report = target.table(ANALYTICS, "reissued_certificates", schema=REPORT_SCHEMA)
    already_reported = report.tagged()

    def process_pending_batches() -> None:
        for tag, landing_write in target.landing.tagged().items():
            if tag not in report.tagged():
                texts = append_text(
                    target.landing.read_writes(landing_write), target, decoder, tag
                )
                report.append(
                    _upsert_responses(target, extractor.ledger_rows(texts, now), tag),
                    tag,
                )

    process_pending_batches()
    files = scan_files(target.spark, source) if isinstance(source, str) else source
    modified_files = replaced_files(files, target.texts.read(), decoder).filter(
        "is_newer"
    )
    modified_paths = materialize(
        modified_files.select(F.col("pdf_filename").alias("file_path"))
    )
    if not modified_paths.isEmpty():
        target.landing.append(
            restrict_to_batch(files, modified_paths, "file_path"),
            f"reissue{len(report.writes()) + 1}",
        )
        process_pending_batches()
    new_writes = [
        write for tag, write in report.tagged().items() if tag not in already_reported
    ]
    return report.read_writes(*new_writes) if new_writes else report.read().limit(0)


def _upsert_responses(target: Warehouse, responses: DataFrame, tag: str) -> DataFrame:
    """Upsert responses into the ledger, rebuild the audit table, and return each file's old and new findings."""
    new_responses = target.table(STAGING, "reissue_replies").append(responses, tag)
    old_responses = target.table(STAGING, "superseded_replies").append(
        restrict_to_batch(target.ledger.read(), new_responses), tag
    )
    target.ledger.upsert(new_responses, tag=tag)
    lab = Lab(target)
    records = materialize(lab.order_records())
    target.replace_table(
        ANALYTICS, "fct_audit", lab.audit_of(lab["stg_pdf__parsed"], records)
    )

    def summarize_findings(prefix: str, ledger_rows: DataFrame) -> DataFrame:
        parsed = stg_pdf__parsed(ledger_rows, lab.settings.id_format)
        failed_rules = aggregate_rule_outcomes(lab.audit_of(parsed, records)).select(
            "pdf_filename", list_rules_with_outcome(FAIL)
        )
        summary = parsed.select("pdf_filename", "ai_status", "order_id").join(
            failed_rules, "pdf_filename", "left"
        )
        return summary.toDF(
            "pdf_filename",
            f"{prefix}_status",
            f"{prefix}_order_id",
            f"{prefix}_failed_rules",
        )

    return summarize_findings("new", new_responses).join(
        summarize_findings("old", old_responses), "pdf_filename", "left"
    )
