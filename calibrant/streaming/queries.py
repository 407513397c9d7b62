"""Stream an export's available Parquet files into a warehouse and return the resulting table.

Calls with the same ``target`` resume from the last checkpoint and process only new files. If
``target`` is omitted, a new warehouse is created in the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from calibrant.adapters.decoders import decode_plain_pdf
from calibrant.operators.decoding import Decoder
from calibrant.plans.models.certificates import parse_replies
from calibrant.plans.models.settings import load_settings
from calibrant.sources.export import Export
from calibrant.sources.schemas import FILES, LEDGER, ORDERS, STATE_CHANGES, TEXTS
from calibrant.sources.warehouse import open_workspace
from calibrant.streaming import documents, records


def stream_documents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    decoder: Decoder = decode_plain_pdf,
) -> DataFrame:
    """Decode each incoming certificate file once and return all decoded texts."""
    warehouse = open_workspace(spark, data_dir, target, without=[TEXTS])
    return documents.stream_documents(
        Export(spark, data_dir).stream(FILES), warehouse, decoder
    ).read()


def stream_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Audit incoming replies and return the stored audit results."""
    replies = Export(spark, data_dir).stream(LEDGER)
    return documents.stream_audit(
        replies, open_workspace(spark, data_dir, target)
    ).audit.read()


def stream_overdue_extractions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return documents that received no reply within 48 hours."""
    export = Export(spark, data_dir)
    warehouse = open_workspace(spark, data_dir, target)
    return documents.stream_overdue_extractions(
        export.stream(TEXTS), export.stream(LEDGER), warehouse
    )


def stream_current_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the latest row for each order, maintained from a stream of snapshot rows."""
    orders = Export(spark, data_dir).stream(ORDERS)
    return records.stream_current_orders(
        orders, open_workspace(spark, data_dir, target)
    ).read()


def stream_duty_segregation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return whether each order's approver differs from its calibrator, with corrections applied."""
    events = Export(spark, data_dir).stream(STATE_CHANGES)
    return records.stream_duty_segregation(
        events, open_workspace(spark, data_dir, target)
    ).read()


def stream_daily_state_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return event counts per day and state, deduplicating events across loads."""
    events = Export(spark, data_dir).stream(STATE_CHANGES)
    return records.stream_daily_state_counts(
        events, open_workspace(spark, data_dir, target)
    ).read()
