"""Incrementally maintain token totals by source, language and tokenizer version.

Each batch of changes is converted to signed deltas: its documents' new counts minus their stored counts.
The deltas are added to the latest totals, so only changed texts are re-tokenized. All metrics are sums
that are partially aggregated before the shuffle, so skewed sources are not a problem.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibrant import storage
from calibrant.llm.token_counters import token_count, tokenizer_version
from calibrant.operators.joins import restrict_to_batch

GROUP_KEYS = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_docs", "n_tokens", "n_bytes")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"
DELTAS_SCHEMA = f"doc_id long, {TOTALS_SCHEMA}"


def build_token_count_upserts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build change records that upsert the counts for these documents by id.

    A null or empty text counts as a document with zero tokens. Long texts are not truncated.
    """
    return docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(tokenizer_version(tokenizer_path)).alias("tokenizer"),
        F.lit(1).cast("long").alias("n_docs"),
        token_count(docs.sparkSession, F.col("text"), tokenizer_path).alias("n_tokens"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def deleted(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build change records that delete these ids' counts for one tokenizer. Deleting an unknown id is a no-op."""
    return docs.select(
        F.col("doc_id").cast("long"),
        *[F.lit(None).cast("string").alias(name) for name in ("source", "lang")],
        F.lit(tokenizer_version(tokenizer_path)).alias("tokenizer"),
        *[F.lit(0).cast("long").alias(name) for name in METRIC_COLUMNS],
    )


class TokenRollup:
    """Token totals persisted in a shared folder. Concurrent writers are not supported.

    Each commit attempt writes its deltas and then its totals as Parquet to a new subfolder. A batch is
    committed once Spark writes the totals' ``_SUCCESS`` marker, so partial writes are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def batches(self) -> dict[str, str]:
        """Return a mapping of committed batch ids to their folders, oldest first."""
        markers = storage.glob(self.spark, self.folder, "*/totals/_SUCCESS")
        folders = [marker.removesuffix("/totals/_SUCCESS") for marker in markers]
        return {
            unquote(folder.rpartition("/")[2].split("-", 2)[2]): folder
            for folder in folders
        }

    def totals(self) -> DataFrame:
        """Return document, token and UTF-8 byte counts per non-empty group, including null sources and languages."""
        return self._read("totals", TOTALS_SCHEMA, list(self.batches().values())[-1:])

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Idempotently apply changes from ``build_token_count_upserts`` and ``deleted``.

        A batch replaces all stored counts for each (doc_id, tokenizer) key it contains. Rows with duplicate
        ids are all counted, a delete has no effect if the batch also upserts that key, and null is treated
        as a regular id. An empty batch is committed as a no-op.

        Return True if the batch was applied, or False if ``batch_id`` was already committed.
        """
        committed = self.batches()
        if batch_id in committed:
            return False
        attempt_path = f"{self.folder}/{len(committed):09d}-{uuid.uuid4().hex}-{quote(batch_id, safe='')}"

        batch_df = storage.materialize(
            changes.select("doc_id", *GROUP_KEYS, *METRIC_COLUMNS)
        )
        existing_df = restrict_to_batch(
            self._read("deltas", DELTAS_SCHEMA, list(committed.values())),
            batch_df,
            ("doc_id", "tokenizer"),
        )
        retractions = existing_df.withColumns(
            {name: -F.col(name) for name in METRIC_COLUMNS}
        )
        _aggregate_deltas(
            batch_df.unionByName(retractions), "doc_id", *GROUP_KEYS
        ).write.parquet(f"{attempt_path}/deltas")

        deltas = self._read("deltas", DELTAS_SCHEMA, [attempt_path]).drop("doc_id")
        writer = _aggregate_deltas(self.totals().unionByName(deltas), *GROUP_KEYS).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{attempt_path}/totals"
        )
        return True

    def _read(self, table: str, schema: str, folders: Sequence[str]) -> DataFrame:
        paths = [storage.escape_glob(f"{folder}/{table}") for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)


def _aggregate_deltas(df: DataFrame, *keys: str) -> DataFrame:
    aggregated_df = df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in METRIC_COLUMNS]
    )
    return aggregated_df.filter(" OR ".join(f"{name} != 0" for name in METRIC_COLUMNS))
