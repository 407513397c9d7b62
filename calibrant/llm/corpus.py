"""Corpus readers and document keys that identify rows with null or duplicate ids."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calibrant.operators.spreading import repartition_small_input
from calibrant.storage import escape_glob


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_input(read_table(spark, folder, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def text_key() -> Column:
    """Return a non-null hash of ``text`` that identifies exact duplicates."""
    return F.xxhash64("text")


def document_key() -> Column:
    """Return a non-null hash of ``doc_id`` and ``text``."""
    return F.xxhash64(
        F.col("doc_id").isNull(), F.col("doc_id").cast("long"), text_key()
    )


def dedup_order(*extra_columns: str) -> Column:
    """Return the sort key for choosing among duplicates: ``doc_id`` with nulls last, then ``doc_key``."""
    return F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "doc_key", *extra_columns
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``doc_key`` and nest each row in a ``doc`` struct to avoid name collisions with intermediate columns."""
    return docs.select(document_key().alias("doc_key"), F.struct("*").alias("doc"))


def deduplicate_by_doc_key(docs: DataFrame) -> DataFrame:
    """Apply ``with_doc_key`` and deduplicate on id and text, keeping the first row by language and source."""
    sort_columns = [
        F.col("doc")[name].asc_nulls_last()
        for name in ("lang", "source", "doc_id")
        if name in docs.columns
    ]
    row_number = F.row_number().over(
        Window.partitionBy("doc_key").orderBy(*sort_columns)
    )
    return (
        with_doc_key(docs)
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )


def bounded_sample(df: DataFrame, key: str, limit: int, total_rows: int) -> DataFrame:
    """Deterministically sample at most ``limit`` of ``total_rows`` rows using a hash of ``key``."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    return (
        df.filter(uniform_hash < 2 * limit / max(total_rows, 1))
        .orderBy(uniform_hash)
        .limit(limit)
    )
