"""Run each corpus operator on a directory with ``documents.parquet``, ``benchmark.parquet`` and ``labels.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calibrant.llm import (
    decontamination,
    jaccard,
    license_scan,
    line_dedup,
    quality,
    secret_scan,
    sharding,
    toxicity,
)
from calibrant.llm.corpus import read_documents, read_table, tokenizer_file
from calibrant.llm.piece_coding import encode_documents
from calibrant.llm.piece_model import load_piece_model

SHARDS = 16
TOXICITY_THRESHOLD = 0.3
PIECE_MODEL = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    contamination = decontamination.find_contamination(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.per_document().select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards of nearly equal byte size, stratified by language, source and length."""
    return sharding.assign_shards(
        read_table(spark, sf_dir, "documents"), shards=SHARDS
    ).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of those matching known patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    model = secret_scan.fit_randomness_model(
        secret_scan.bootstrap_samples(read_table(spark, sf_dir, "documents"))
    )
    return secret_scan.scan_secrets(read_documents(spark, sf_dir), model).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive category and the supporting sentences."""
    licenses = license_scan.scan_licenses(read_documents(spark, sf_dir))
    return licenses.withColumns(
        {name: F.array_join(name, ",") for name in ("licenses", "sentences")}
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, its quality probability and whether it passes the quality filter."""
    return quality.assess_quality(read_documents(spark, sf_dir))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with its component's minimum id, linking texts at 80% Jaccard similarity of five-word shingles."""
    components = jaccard.JaccardJoin(read_documents(spark, sf_dir)).components()
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without exact or near-duplicates of lines that occur earlier in the corpus."""
    deduplicated = line_dedup.deduplicate_lines(read_documents(spark, sf_dir))
    return deduplicated.select("doc.doc_id", "n_lines", "n_removed", "text")


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the original text."""
    return encode_documents(
        read_documents(spark, sf_dir), load_piece_model(tokenizer_file(PIECE_MODEL))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 75% of the labels and holding out the rest for evaluation."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    return toxicity.flag_toxicity(read_documents(spark, sf_dir), train_labels).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "is_toxic",
    )
