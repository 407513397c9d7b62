"""Track the pipeline stage of each certificate file and detect changes that the daily job misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.functions.replies import OK
from calibrant.operators.decoding import Decoder, extract_text
from calibrant.operators.joins import lookup_join, restrict_to_batch
from calibrant.operators.shaping import union_all
from calibrant.sources.files import (
    build_file_manifest,
    filter_issued_certificates,
    filter_pdf_files,
)
from calibrant.storage import materialize


def document_status(
    files: DataFrame, texts: DataFrame, parsed: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the furthest stage reached by each filename on the file server, in the text table or in the ledger."""
    known_orders = orders.select("order_id", F.lit(True).alias("has_order"))
    file_records = union_all(
        [
            filter_issued_certificates(files).select(
                F.col("file_path").alias("pdf_filename"), F.lit(True).alias("is_file")
            ),
            texts.select("pdf_filename", F.lit(True).alias("is_text")),
            lookup_join(parsed, known_orders, "order_id").select(
                "pdf_filename", "ai_status", "has_order"
            ),
        ]
    )
    status = F.max("ai_status")
    stage = (
        F.when(
            status == OK, F.when(F.bool_or("has_order"), "audited").otherwise("orphan")
        )
        .when(status.isNotNull(), "in_review")
        .when(F.bool_or("is_text"), "awaiting_model")
        .otherwise("awaiting_text")
    )
    return file_records.groupBy("pdf_filename").agg(
        (F.count("is_file") > 0).alias("on_server"),
        F.count("is_text").alias("text_rows"),
        status.alias("ai_status"),
        stage.alias("stage"),
    )


def duplicate_files(files: DataFrame, decoder: Decoder) -> DataFrame:
    """Pair each duplicate with the oldest byte-identical file, shuffling hashes instead of file contents.

    Files with no extractable text are excluded because they are never audited. This check decodes only the originals.
    """
    certificates = filter_issued_certificates(files)
    manifest = materialize(build_file_manifest(certificates))
    oldest_filename = F.min(F.struct("modified_at", "pdf_filename"))[
        "pdf_filename"
    ].alias("original")
    originals = materialize(
        manifest.groupBy("sha256")
        .agg(oldest_filename, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    contents = certificates.select(F.col("file_path").alias("original"), "file_bytes")
    decoded = extract_text(restrict_to_batch(contents, originals, "original"), decoder)
    readable = decoded.filter(
        F.col("page_count").isNotNull() & (F.col("raw_text") != "")
    )
    return (
        lookup_join(
            manifest,
            restrict_to_batch(originals, readable, "original"),
            "sha256",
            "inner",
        )
        .filter(F.col("pdf_filename") != F.col("original"))
        .select("pdf_filename", "original", "copies", "size_bytes")
    )


def replaced_files(files: DataFrame, texts: DataFrame, decoder: Decoder) -> DataFrame:
    """Find files whose current text matches none of their stored versions.

    Only previously ingested filenames are decoded. Texts are compared by SHA-256 to avoid shuffling them.
    """
    pdf_files = filter_pdf_files(files).select(
        F.col("file_path").alias("pdf_filename"), "modified_at", "file_bytes"
    )
    ingested_filenames = materialize(
        restrict_to_batch(
            pdf_files.select("pdf_filename"), texts.select("pdf_filename").distinct()
        )
    )
    digest = F.unhex(F.sha2("raw_text", 256)).alias("digest")
    server_digests = extract_text(
        restrict_to_batch(pdf_files, ingested_filenames), decoder
    ).select(
        "pdf_filename", digest, "modified_at", F.length("raw_text").alias("text_length")
    )
    stored_digests = restrict_to_batch(texts, ingested_filenames).select(
        "pdf_filename", digest, F.col("file_date").alias("stored_date")
    )
    max_exprs = [
        F.max(name).alias(name)
        for name in ("modified_at", "stored_date", "text_length")
    ]
    return (
        union_all([server_digests, stored_digests])
        .groupBy("pdf_filename", "digest")
        .agg(*max_exprs)
        .groupBy("pdf_filename")
        .agg(
            *max_exprs,
            F.bool_or(F.col("stored_date").isNull()).alias("has_unstored_text")
        )
        .filter("has_unstored_text")
        .withColumn("is_newer", F.col("modified_at") > F.col("stored_date"))
        .select("pdf_filename", "modified_at", "stored_date", "is_newer", "text_length")
    )
