"""Score toxicity with a convolutional classifier and calibrate a threshold per language.

The model is trained on a bounded sample of labelled texts and broadcast; feature hashing fixes its
size at 8 MB. Each text is then scored in full within its partition, without a shuffle. Thresholds
are calibrated on per-language histograms of the scores of all labelled documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calibrant.llm.batches import Columns, map_text_batches, slice_bounds
from calibrant.llm.convnet import ConvNet, Encoded, train
from calibrant.llm.corpus import bounded_sample, text_key
from calibrant.operators.joins import lookup_join
from calibrant.storage import materialize

SCORE_BINS = 200
DEFAULT_THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 20 * 2**20,
) -> ConvNet:
    """Train on ``labels`` (doc_id, toxic), using up to ``max_documents`` full texts totalling at most ``max_bytes``.

    A quarter of the sample is reserved for toxic documents, and texts are deduplicated. Null labels
    and ids are ignored, and a text or id with conflicting labels is treated as toxic. With no labels,
    the model gives every text a low score.
    """
    deduped_labels = _deduplicate_labels(labels)
    class_counts = dict(deduped_labels.groupBy("toxic").count().collect())
    quotas = {1: max_documents // 4, 0: max_documents - max_documents // 4}
    toxic_df, non_toxic_df = (
        bounded_sample(
            deduped_labels.filter(F.col("toxic") == label),
            "doc_id",
            quota,
            class_counts.get(label, 0),
        )
        for label, quota in quotas.items()
    )
    sampled_df = docs.select("doc_id", "text").join(
        F.broadcast(toxic_df.union(non_toxic_df)), "doc_id"
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    deduped_df = (
        sampled_df.filter(size <= max_bytes)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    deduped_df = materialize(deduped_df.withColumns({"key": text_key(), "size": size}))

    candidates = (
        deduped_df.select("key", "size").orderBy("key").limit(max_documents).toArrow()
    )
    selected_keys = np.asarray(candidates["key"])[
        np.cumsum(candidates["size"]) <= max_bytes
    ].tolist()
    sample = (
        deduped_df.filter(F.col("key") <= max(selected_keys, default=None))
        .toArrow()
        .sort_by("key")
    )
    texts = sample["text"].combine_chunks()
    encoded = [
        text
        for chunk in slice_bounds(pc.binary_length(texts))
        for text in Encoded.of(texts[chunk]).each_text()
    ]
    return train(encoded, np.asarray(sample["toxic"]))


def score_toxicity(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Return doc_id, lang and a toxicity ``score`` in [0, 1] for each input row, based only on its text.

    Null and empty texts are scored as having no words, and long texts are not truncated.
    Duplicate rows and null ids are preserved. Empty input produces empty output.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        scores = ConvNet(**broadcast_params.value).probabilities(
            Encoded.of(batch["text"])
        )
        yield {"doc_id": batch["doc_id"], "lang": batch["lang"], "score": scores}

    return map_text_batches(
        docs.select("doc_id", "lang", "text"),
        score_batch,
        "doc_id long, lang string, score double",
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_toxic: int = 20
) -> tuple[DataFrame, float]:
    """Return the F1-optimal threshold per ``lang`` with at least ``min_toxic`` toxic labels, and a global threshold.

    Each threshold lies midway between the lowest flagged score and the highest unflagged score.
    Ties resolve to the lowest threshold. Null is treated as a separate language.
    """
    labelled_df = lookup_join(scores, _deduplicate_labels(labels), "doc_id", "inner")
    score_bin = F.least(
        F.floor(F.col("score") * SCORE_BINS), F.lit(SCORE_BINS - 1)
    ).alias("bin")
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "toxic")]
    histogram = materialize(
        labelled_df.withColumn("n", F.lit(1)).groupBy("lang", score_bin).agg(*sum_exprs)
    )
    global_histogram = histogram.groupBy(F.lit("all").alias("lang"), "bin").agg(
        *sum_exprs
    )
    global_best = _best_thresholds(global_histogram, 1).first()
    return _best_thresholds(histogram, min_toxic), (
        global_best.threshold if global_best else DEFAULT_THRESHOLD
    )


def flag_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit, score and calibrate, returning the ``score_toxicity`` columns plus ``threshold`` and ``is_toxic``."""
    scores = materialize(score_toxicity(docs, fit_toxicity(docs, labels)))
    lang_thresholds, global_threshold = calibrate_thresholds(scores, labels)
    joined_df = lookup_join(scores, lang_thresholds, "lang").fillna(
        global_threshold, "threshold"
    )
    return joined_df.withColumn("is_toxic", F.col("score") >= F.col("threshold"))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    return valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _best_thresholds(histogram: DataFrame, min_toxic: int) -> DataFrame:
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("bin"))
    total_toxic = F.sum("toxic").over(lang_window)
    candidates = histogram.select(
        "lang",
        total_toxic.alias("all_toxic"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("n").over(desc_window) + total_toxic)
        ).alias("f1"),
        (
            (F.col("bin") + F.lead("bin", default=-1).over(desc_window) + 1)
            / (2 * SCORE_BINS)
        ).alias("threshold"),
    )
    best_threshold = F.max_by("threshold", F.struct("f1", -F.col("threshold"))).alias(
        "threshold"
    )
    return (
        candidates.filter(F.col("all_toxic") >= min_toxic)
        .groupBy("lang")
        .agg(best_threshold)
    )
