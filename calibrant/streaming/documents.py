"""Streaming jobs for certificate processing: text decoding, field extraction and auditing."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.jobs.documents import append_text, exclude_decoded_files
from calibrant.jobs.intake import AuditTables
from calibrant.operators.decoding import Decoder
from calibrant.operators.joins import (
    lookup_join,
    prefilter_lookup_table,
    filter_pending,
    restrict_to_batch,
)
from calibrant.operators.shaping import union_all
from calibrant.operators.snapshots import with_stored_row
from calibrant.plans.documents.prompts import Extractor, documents_named
from calibrant.plans.models.catalog import Lab
from calibrant.sources.files import filter_issued_certificates
from calibrant.sources.schemas import SCHEMAS, TEXTS
from calibrant.sources.tables import Table
from calibrant.sources.warehouse import ANALYTICS, STAGING, Warehouse
from calibrant.storage import materialize
from calibrant.streaming.batches import catch_up

REPLY_DEADLINE = timedelta(hours=48)


def stream_documents(files: DataFrame, target: Warehouse, decoder: Decoder) -> Table:
    """Decode and store each incoming certificate file once, and return the text table."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        append_text(exclude_decoded_files(batch_df, target), target, decoder, tag)

    catch_up(filter_issued_certificates(files), target, "documents", process_batch)
    return target.texts


def stream_extraction(
    texts: DataFrame, target: Warehouse, extractor: Extractor
) -> DataFrame:
    """Upsert one reply per file into the ledger, using its latest text, and return this stream's rows.

    ``prompted_texts`` tracks the input text of each reply. A file is resubmitted only when a new text
    supersedes the stored one. Files with a reply from another writer are skipped.
    """
    prompted = target.table(STAGING, "prompted_texts", ["pdf_filename"], SCHEMAS[TEXTS])

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        filenames = batch_df.select("pdf_filename").distinct()
        external_replies = filter_pending(
            restrict_to_batch(target.ledger.read(), filenames),
            prompted.read(),
            prompted.key,
        )
        candidates = documents_named(
            batch_df, filter_pending(filenames, external_replies, prompted.key)
        )
        is_newer = F.col("stored").isNull() | (
            F.struct(*candidates.columns) > F.col("stored")
        )
        documents = prompted.upsert(
            with_stored_row(candidates, prompted.read(), prompted.key).filter(is_newer),
            tag=tag,
        )
        target.ledger.upsert(extractor.ledger_rows(documents), tag=tag)

    catch_up(texts, target, "extraction", process_batch)
    return restrict_to_batch(target.ledger.read(), prompted.read())


def stream_audit(replies: DataFrame, target: Warehouse) -> AuditTables:
    """Triage and audit incoming replies, appending the results to ``live_audit`` and ``live_review``.

    Order records are materialized from the snapshot logs once per run rather than per micro-batch.
    """
    audit_tables = AuditTables(target, "live")
    order_records = materialize(Lab(target).order_records())

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        audit_tables.append(batch_df, order_records, tag)

    catch_up(replies, target, "audit", process_batch)
    return audit_tables


def stream_overdue_extractions(
    texts: DataFrame,
    replies: DataFrame,
    target: Warehouse,
    timeout: timedelta = REPLY_DEADLINE,
) -> DataFrame:
    """Join documents to replies and return the documents with no reply by their deadline.

    A stream-stream outer join requires a watermark and would drop late data, so unmatched documents
    are tracked in ``unanswered_documents`` instead. Deadlines are compared with the latest reply
    timestamp. A late-arriving reply still clears its document if it was processed within the deadline.
    """
    reply_times = target.table(
        STAGING,
        "reply_times",
        schema="pdf_filename string, _processed_at timestamp_ntz",
    )
    unanswered = target.table(
        ANALYTICS,
        "unanswered_documents",
        ["pdf_filename", "file_date"],
        "pdf_filename string, file_date timestamp_ntz, deadline timestamp_ntz, is_overdue boolean",
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        reply_times.append(batch_df.dropna(subset="_processed_at"), tag)
        all_replies = reply_times.read()
        pending = union_all(
            [
                unanswered.read(),
                batch_df.dropna(subset="file_date").select(*unanswered.key).distinct(),
            ]
        )
        deadline = F.col("file_date") + F.lit(timeout)
        statuses = (
            lookup_join(
                pending,
                prefilter_lookup_table(all_replies, pending, "pdf_filename"),
                "pdf_filename",
            )
            .groupBy(*unanswered.key, deadline.alias("deadline"))
            .agg(
                F.max("is_overdue").alias("was_overdue"),
                (
                    F.count_if(
                        F.col("_processed_at").between(F.col("file_date"), deadline)
                    )
                    > 0
                ).alias("is_answered"),
            )
            .withColumn(
                "is_overdue",
                (
                    deadline < all_replies.agg(F.max("_processed_at")).scalar()
                ).eqNullSafe(True),
            )
        )
        new_state = F.when(~F.col("is_answered"), F.col("is_overdue"))
        changed = materialize(
            statuses.filter(~new_state.eqNullSafe(F.col("was_overdue")))
        )
        unanswered.upsert(
            changed.filter(~F.col("is_answered")), removed=changed.filter("is_answered")
        )

    events = union_all(
        [
            texts.select("pdf_filename", "file_date"),
            replies.select("pdf_filename", "_processed_at"),
        ]
    )
    catch_up(events, target, "overdue_extractions", process_batch)
    return unanswered.read().filter("is_overdue").drop("is_overdue")
