"""Daily document job: ingest new certificate files and store their text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.operators.decoding import Decoder, extract_text
from calibrant.operators.joins import new_files, restrict_to_batch
from calibrant.operators.shaping import union_all
from calibrant.sources.files import fetch_files, filter_issued_certificates, scan_files
from calibrant.sources.tables import Table
from calibrant.sources.warehouse import Warehouse
from calibrant.storage import estimate_size_bytes, materialize

FileSource = str | DataFrame
"""A folder path or a DataFrame of files."""


def sync_documents(source: FileSource, target: Warehouse, decoder: Decoder) -> int:
    """Ingest new files and return the number of files whose text was stored by this run.

    Text is stored for every landing batch that lacks it, so an interrupted run is completed by
    the next one. Only those batches are read, never the whole archive.
    """
    backlog = {
        tag: exclude_decoded_files(files, target)
        for tag, files in get_pending_landings(target, target.texts).items()
    }
    land_files(source, target)
    pending_batches = get_pending_landings(target, target.texts) | backlog
    return sum(
        append_text(files, target, decoder, tag).count()
        for tag, files in pending_batches.items()
    )


def land_files(source: FileSource, target: Warehouse) -> None:
    """Append files with new filenames to the landing table unchanged. Skip the write if there are none.

    A file whose bytes cannot be fetched is skipped, so the next run retries it.
    """
    files = _with_pdf_filename(
        scan_files(target.spark, source)
        if isinstance(source, str)
        else filter_issued_certificates(source)
    )
    existing_names = union_all(
        [_with_pdf_filename(target.landing.read()), target.texts.read()]
    ).select("pdf_filename")
    new_metadata = materialize(new_files(files.drop("file_bytes"), existing_names))
    if new_metadata.isEmpty():
        return
    if isinstance(source, str):
        fetched_files = fetch_files(new_metadata, source)
    elif estimate_size_bytes(new_metadata) < estimate_size_bytes(existing_names):
        fetched_files = restrict_to_batch(files, new_metadata)
    else:
        # On a first run nearly all filenames are new; join to the smaller list to avoid shuffling file bytes.
        fetched_files = new_files(files, existing_names)
    target.landing.append(fetched_files.filter(F.col("file_bytes").isNotNull()))


def get_pending_landings(
    target: Warehouse, output_table: Table
) -> dict[str, DataFrame]:
    """Return the landing batches not yet written to ``output_table``, keyed by the tag to write them under."""
    processed = output_table.tagged()
    landing_writes = {
        f"landing{write.number}": write for write in target.landing.writes()
    }
    return {
        tag: target.landing.read_writes(write)
        for tag, write in landing_writes.items()
        if tag not in processed
    }


def exclude_decoded_files(files: DataFrame, target: Warehouse) -> DataFrame:
    """Drop the few files that are already decoded. Matches on filename first to avoid shuffling file bytes."""
    decoded_names = target.texts.read().select("pdf_filename").distinct()
    return new_files(
        _with_pdf_filename(files),
        materialize(
            restrict_to_batch(
                _with_pdf_filename(files).select("pdf_filename"), decoded_names
            )
        ),
    )


def append_text(
    files: DataFrame, target: Warehouse, decoder: Decoder, tag: str | None = None
) -> DataFrame:
    """Decode files and append their text. Return the new rows, read back from storage."""
    decoder_input = _with_pdf_filename(files).select(
        "pdf_filename", F.col("modified_at").alias("file_date"), "file_bytes"
    )
    return target.texts.append(extract_text(decoder_input, decoder), tag)


def _with_pdf_filename(files: DataFrame) -> DataFrame:
    return files.withColumn("pdf_filename", F.col("file_path"))
