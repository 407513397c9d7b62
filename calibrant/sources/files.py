"""Readers for directories of certificate files.

A file table has the columns ``file_path`` (relative to the directory), ``modified_at``,
``size_bytes`` and ``file_bytes``.
"""

import logging
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from calibrant import storage
from calibrant.functions.text import has_extension
from calibrant.functions.times import in_utc, truncate_to_seconds
from calibrant.sources.export import FILE_STREAM_OPTIONS
from calibrant.sources.schemas import FILES, SCHEMAS

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILES_PER_BATCH = 32


def scan_files(
    spark: SparkSession, directory: str, extension: str = "pdf"
) -> DataFrame:
    """Read a directory's top-level files with the given extension (case-insensitive).

    Empty files and names that start with ``.`` or ``_`` are skipped. No file is opened unless
    ``file_bytes`` is selected.
    """
    return _load_file_table(spark, spark.read, directory, extension)


def stream_files(
    spark: SparkSession, directory: str, extension: str = "pdf"
) -> DataFrame:
    """Stream the files that ``scan_files`` would read, processing each once regardless of its age."""
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA).options(**FILE_STREAM_OPTIONS)
    return _load_file_table(spark, reader, directory, extension)


def _load_file_table(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    directory: str,
    extension: str,
) -> DataFrame:
    extension_glob = "".join(f"[{char.lower()}{char.upper()}]" for char in extension)
    # Without recursive lookup, Spark treats a subdirectory such as "year=2024" as a partition and ignores
    # the top-level files. The path filter excludes subdirectories before any file is opened.
    reader = reader.format("binaryFile").options(
        pathGlobFilter=f"[^._]*.{extension_glob}", recursiveFileLookup=True
    )
    depth = storage.qualify_path(spark, directory).rstrip("/").count("/") + 2
    return (
        reader.load(storage.escape_glob(directory))
        .filter(F.size(F.split("_metadata.file_path", "/")) == depth)
        .select(
            F.substring_index("path", "/", -1).alias("file_path"),
            in_utc(F.col("modificationTime")).alias("modified_at"),
            F.col("length").alias("size_bytes"),
            F.col("content").alias("file_bytes"),
        )
    )


def build_file_manifest(files_df: DataFrame) -> DataFrame:
    """Return each file's name, modification time (to the second), size and SHA-256 for later integrity checks."""
    return files_df.select(
        F.col("file_path").alias("pdf_filename"),
        truncate_to_seconds(F.col("modified_at")).alias("modified_at"),
        F.octet_length("file_bytes").cast("long").alias("size_bytes"),
        F.sha2("file_bytes", 256).alias("sha256"),
    )


def fetch_files(listing_df: DataFrame, directory: str) -> DataFrame:
    """Read only the listed files from a directory, on the executors. Unreadable files get null ``file_bytes``.

    This avoids joining the listing to ``scan_files``, which would open every file in the directory.
    """
    spark = listing_df.sparkSession
    root_uri = quote(storage.qualify_path(spark, directory), safe=":/@").replace(
        "s3a://", "s3://", 1
    )

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(root_uri)

        def read_file_bytes(file_path: str) -> bytes | None:
            try:
                with file_system.open_input_stream(
                    f"{root}/{file_path}", compression=None
                ) as file:
                    return file.read()
            except OSError as error:
                logging.getLogger(__name__).warning(
                    "Left %s for the next run: %s", file_path, error
                )
                return None

        for batch in batches:
            for offset in range(0, batch.num_rows, FILES_PER_BATCH):
                chunk = batch.slice(offset, FILES_PER_BATCH)
                contents = [
                    read_file_bytes(file_path)
                    for file_path in chunk["file_path"].to_pylist()
                ]
                yield chunk.append_column("file_bytes", pa.array(contents, pa.binary()))

    metadata_df = listing_df.select("file_path", "modified_at", "size_bytes")
    repartitioned_df = metadata_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return repartitioned_df.mapInArrow(fetch_batches, SCHEMAS[FILES])


def filter_pdf_files(files_df: DataFrame) -> DataFrame:
    """Return the PDFs in a file table, including those in subdirectories."""
    return files_df.filter(has_extension(F.col("file_path"), "pdf"))


def filter_issued_certificates(files_df: DataFrame) -> DataFrame:
    """Return only the top-level PDFs. Subdirectories contain drafts and withdrawn certificates."""
    return filter_pdf_files(files_df).filter(~F.col("file_path").contains("/"))
