"""End-to-end pipeline for new files: ingestion, decoding, LLM extraction, triage and audit."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.functions.replies import OK
from calibrant.functions.text import extract_key
from calibrant.jobs.documents import FileSource, sync_documents, get_pending_landings
from calibrant.operators.decoding import Decoder
from calibrant.operators.joins import (
    prefilter_lookup_table,
    filter_pending,
    restrict_to_batch,
)
from calibrant.operators.shaping import union_all
from calibrant.plans.compliance.findings import (
    FAIL,
    UNKNOWN,
    aggregate_rule_outcomes,
    list_rules_with_outcome,
)
from calibrant.plans.documents.prompts import Extractor
from calibrant.plans.models import audit, certificates
from calibrant.plans.models.catalog import Lab
from calibrant.plans.models.settings import AuditSettings, load_settings
from calibrant.sources.schemas import FLOORS, LIMITS
from calibrant.sources.tables import Table
from calibrant.sources.warehouse import ANALYTICS, Warehouse
from calibrant.storage import materialize

NEW_FILES = "new_files"


@dataclass(frozen=True)
class AuditTables:
    """Two tables appended to together: ``NAME_audit`` for accepted responses, ``NAME_review`` for the rest."""

    target: Warehouse
    name: str

    @cached_property
    def settings(self) -> AuditSettings:
        return load_settings(self.target)

    @property
    def audit(self) -> Table:
        return self.target.table(
            ANALYTICS, f"{self.name}_audit", schema=audit.AUDIT_SCHEMA
        )

    @property
    def review(self) -> Table:
        return self.target.table(
            ANALYTICS, f"{self.name}_review", schema=certificates.REVIEW_SCHEMA
        )

    def append(self, responses: DataFrame, order_records: DataFrame, tag: str) -> None:
        """Triage ledger rows and audit them against ``order_records``. The audit table is written last."""
        id_format, version = self.settings
        self.review.append(certificates.review_queue(responses, id_format), tag)
        parsed = certificates.stg_pdf__parsed(responses, id_format)
        filtered_orders = prefilter_lookup_table(order_records, parsed, "order_id")
        evidence = audit.audit_evidence(
            parsed, filtered_orders, self.target[LIMITS], self.target[FLOORS], version
        )
        self.audit.append(evidence, tag)

    def per_file(self) -> DataFrame:
        """Return each file's status and, for audited files, the rules with a failed or unknown outcome."""
        audited = aggregate_rule_outcomes(self.audit.read(), "order_id").select(
            "pdf_filename",
            F.lit(OK).alias("ai_status"),
            "order_id",
            list_rules_with_outcome(FAIL).alias("failed_rules"),
            list_rules_with_outcome(UNKNOWN).alias("unknown_rules"),
        )
        order_id = extract_key(
            F.col("raw_certificate_id"), self.settings.id_format
        ).alias("order_id")
        return union_all(
            [audited, self.review.read().select("pdf_filename", "ai_status", order_id)]
        )


def audit_new_files(
    source: FileSource,
    target: Warehouse,
    decoder: Decoder,
    extractor: Extractor,
    now: datetime | None = None,
) -> AuditTables:
    """Audit each new file or queue it for review, without waiting for the daily build.

    Each step commits its output under the landing batch's tag, so a restart resumes after the last
    committed step and repeats neither decoding nor model calls.
    """
    sync_documents(source, target, decoder)
    audit_tables = AuditTables(target, NEW_FILES)
    pending_tags = list(get_pending_landings(target, audit_tables.audit))
    order_records = materialize(Lab(target).order_records()) if pending_tags else None
    for tag in pending_tags:
        texts = target.texts.read_writes(target.texts.tagged()[tag])
        target.ledger.append(
            extractor.ledger_rows(
                filter_pending(texts, target.ledger.read(), "pdf_filename"), now
            ),
            tag,
        )
        audit_tables.append(
            restrict_to_batch(target.ledger.read(), texts), order_records, tag
        )
    return audit_tables
