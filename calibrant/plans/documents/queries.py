"""Document reports over a data directory.

Reports that compare against the file server read it from ``folder``. An export includes a copy of its files.
"""

from pyspark.sql import DataFrame, SparkSession

from calibrant.adapters.decoders import decode_plain_pdf
from calibrant.operators import decoding, joins
from calibrant.plans.documents import tracking
from calibrant.plans.models.catalog import Lab
from calibrant.sources.files import (
    filter_issued_certificates,
    filter_pdf_files,
    scan_files,
)
from calibrant.sources.schemas import FILES, LEDGER, TEXTS
from calibrant.sources.warehouse import Warehouse


def _load_certificate_files(
    spark: SparkSession, lab: Lab, folder: str | None
) -> DataFrame:
    if folder:
        return scan_files(spark, folder)
    if isinstance(lab.sources, Warehouse):
        raise ValueError(
            "A warehouse holds only the files already taken in: name the file server's folder"
        )
    return lab[FILES]


def new_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the files that the next document run would ingest, without reading their contents."""
    lab = Lab.open(spark, data_dir)
    listing = filter_issued_certificates(
        _load_certificate_files(spark, lab, folder)
    ).drop("file_bytes")
    return joins.new_files(
        listing.withColumnRenamed("file_path", "pdf_filename"), lab[TEXTS]
    )


def extract_text(
    spark: SparkSession, data_dir: str, decoder: decoding.Decoder = decode_plain_pdf
) -> DataFrame:
    """Extract the page count and text of every PDF. Files that fail to decode are kept and flagged."""
    files = filter_pdf_files(Lab.open(spark, data_dir)[FILES])
    return decoding.extract_text(files.select("file_path", "file_bytes"), decoder)


def document_status(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report each file's pipeline stage: awaiting text, awaiting the model, in review, orphan or audited."""
    lab = Lab.open(spark, data_dir)
    files = _load_certificate_files(spark, lab, folder)
    return tracking.document_status(
        files, lab[TEXTS], lab["stg_pdf__parsed"], lab["stg_orders"]
    )


def duplicate_files(
    spark: SparkSession, data_dir: str, decoder: decoding.Decoder = decode_plain_pdf
) -> DataFrame:
    """Find certificates duplicated under another filename, which would be extracted and audited twice."""
    return tracking.duplicate_files(Lab.open(spark, data_dir)[FILES], decoder)


def replaced_files(
    spark: SparkSession,
    data_dir: str,
    decoder: decoding.Decoder = decode_plain_pdf,
    folder: str | None = None,
) -> DataFrame:
    """Find files whose text on the server matches none of the texts stored for that filename."""
    lab = Lab.open(spark, data_dir)
    return tracking.replaced_files(
        _load_certificate_files(spark, lab, folder), lab[TEXTS], decoder
    )
