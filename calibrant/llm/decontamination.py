"""Detect benchmark contamination in a corpus with a prefix-filtered set containment join.

Each benchmark item is split into sliding word windows, and each distinct window is a *probe*: a set
of word shingles. A document span that contains enough of a probe's shingles must contain at least
one of its rarest shingles, called its prefix. The join has four stages:

1. Scan the corpus to count the probes' shingles and rank them by frequency.
2. Scan it again to find occurrences of prefix shingles, along with the surrounding shingles.
3. Join the occurrences to the prefixes, applying length and position filters.
4. Verify containment over spans of the same length as the probe.

Texts are never shuffled and the benchmark is never collected: the scans use only a bounded-size
Bloom filter of it. Adaptive query execution handles skew, such as a passage quoted by a third of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibrant.llm.arrays import let
from calibrant.llm.batches import Columns, map_text_batches, to_list_array
from calibrant.llm.bloom import build_bloom_filter
from calibrant.llm.corpus import document_key, with_doc_key
from calibrant.llm.words import NOT_ALPHANUMERIC, Words, concat_ranges
from calibrant.operators.joins import lookup_join
from calibrant.storage import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document span to a benchmark passage.

    Probes have ``window_words`` words; a shorter, non-empty item becomes a single probe. A span of the
    same length matches if it contains at least ``min_percent`` of the probe's distinct shingles. At 100
    they must also be in the same order, giving an exact word match. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"Shingles must fit the window and the percentage lie in 1..100: {self}"
            )


@dataclass(frozen=True)
class ContaminationResult:
    """``documents``: doc_key, doc_id, n_words. ``matches``: doc_key, doc_id, item_id, start, end, containment.

    ``start`` and ``end`` are zero-based word offsets into the document; ``end`` is exclusive.
    """

    documents: DataFrame
    matches: DataFrame

    def per_document(self) -> DataFrame:
        """Return each document row's word count, matched word count and matched item ids, sorted as strings."""
        preceding_window = (
            Window.partitionBy("doc_key")
            .orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        new_hit_count = F.greatest(
            F.col("end") - F.greatest("start", F.max("end").over(preceding_window)),
            F.lit(0),
        )
        hits = (
            self.matches.withColumn("newly_hit", new_hit_count)
            .groupBy("doc_key")
            .agg(
                F.sum("newly_hit").alias("n_hit"),
                F.collect_set(F.col("item_id").cast("string")).alias("item_ids"),
            )
        )
        return self.documents.join(hits, "doc_key", "left").select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> ContaminationResult:
    """Find every document span that matches a passage in ``benchmark`` (item_id, text).

    Null and empty texts on either side have no words and never match. Long texts are not truncated.
    Duplicate documents are each reported, with their matches listed once; a null ``doc_id`` is
    preserved. Items that share an id are treated as one item. An item with a null id counts toward matched
    words but is omitted from ``item_ids``. An empty benchmark yields no matches, and an empty corpus no rows.
    """
    item_windows = materialize(_build_item_windows(benchmark, config.window_words))
    probes = materialize(
        _build_probes(
            item_windows.select("probe", "text").distinct(), config.shingle_words
        )
    )
    widths = [row.width for row in probes.select("width").distinct().collect()]
    texts = docs.select(document_key().alias("doc_key"), "doc_id", "text")
    prefixes = materialize(
        _prefixes(
            probes,
            _count_shingle_frequencies(texts, probes, widths),
            config.min_percent,
        )
    )
    scanned = materialize(
        _scan_prefix_shingles(texts, prefixes, widths, config.window_words)
    )

    probe_matches = _verify(
        scanned.filter("shingle IS NOT NULL"), prefixes, config.min_percent
    )
    matches = lookup_join(probe_matches, item_windows.drop("text"), "probe", "inner")
    return ContaminationResult(
        scanned.filter("shingle IS NULL").select("doc_key", "doc_id", "n_words"),
        matches.groupBy("doc_key", "doc_id", "item_id", "start", "end").agg(
            F.max("containment").alias("containment")
        ),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_contamination`` and return the rest unchanged."""
    contaminated_keys = materialize(
        find_contamination(docs, benchmark, config).matches.select("doc_key").distinct()
    )
    return (
        with_doc_key(docs)
        .join(contaminated_keys, "doc_key", "left_anti")
        .select("doc.*")
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window_words), " ")
        )

    words = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )
    windows = benchmark.select(
        "item_id", F.explode(let(words, build_windows)).alias("text")
    ).filter(F.col("text") != "")
    return windows.distinct().withColumn("probe", F.xxhash64("text"))


def _build_probes(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each probe's shingles in order. A probe shorter than ``shingle_words`` gets one narrower shingle."""

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Words(batch["text"], NOT_ALPHANUMERIC)
        widths = np.minimum(words.counts, shingle_words)
        for width in np.unique(widths):
            mask = widths == width
            shingle_starts, hashes = words.shingles(width)
            shingles = to_list_array(
                hashes[mask[words.owners[shingle_starts]]],
                words.counts[mask] - width + 1,
            )
            yield {
                "probe": batch["probe"].filter(mask),
                "width": widths[mask],
                "shingles": shingles,
            }

    return map_text_batches(
        windows, shingle_batch, "probe long, width int, shingles array<long>"
    )


def _count_shingle_frequencies(
    texts: DataFrame, probes: DataFrame, widths: list[int]
) -> DataFrame:
    benchmark_filter = build_bloom_filter(
        probes.select(F.explode("shingles")).distinct()
    )

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Words(batch["text"], NOT_ALPHANUMERIC, lower=True)
        for width in widths:
            _, hashes = words.shingles(width)
            yield dict(
                zip(
                    ("shingle", "n"),
                    np.unique(hashes[benchmark_filter(hashes)], return_counts=True),
                )
            )

    partial_counts = map_text_batches(
        texts.select("text"), count_batch, "shingle long, n long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))


def _prefixes(probes: DataFrame, frequencies: DataFrame, min_percent: int) -> DataFrame:
    """Select each probe's k + 1 rarest shingles, where k is the number a match may be missing."""
    shingle_sets = probes.withColumn(
        "members", F.array_distinct("shingles")
    ).withColumn("set_size", F.size("members"))
    probe_shingles = shingle_sets.withColumn("shingle", F.explode("members")).join(
        frequencies, "shingle", "left"
    )
    frequency_window = Window.partitionBy("probe").orderBy(
        F.asc_nulls_first("frequency"), "shingle"
    )
    ranked = probe_shingles.select(
        *("shingle", "probe", "width", "shingles", "set_size"),
        (F.array_position("shingles", F.col("shingle")) - 1).alias("offset"),
        F.ceil(F.col("set_size") * min_percent / 100).alias("needed"),
        F.row_number().over(frequency_window).alias("rank"),
    )
    return ranked.filter("rank <= set_size - needed + 1").drop("rank")


def _scan_prefix_shingles(
    texts: DataFrame, prefixes: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Emit one null-shingle row per document, plus one row per shingle occurrence that passes the prefix Bloom filter."""
    prefix_filter = build_bloom_filter(prefixes.select("shingle"))

    def scan_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Words(batch["text"], NOT_ALPHANUMERIC, lower=True)
        doc_columns = {
            "doc_key": batch["doc_key"],
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
        }
        yield doc_columns
        for width in widths:
            shingle_starts, hashes = words.shingles(width)
            hit_indices = prefix_filter(hashes)
            doc_indices = words.owners[shingle_starts[hit_indices]]
            positions = shingle_starts[hit_indices] - words.offsets[doc_indices]
            n_preceding = np.minimum(positions, window_words - width)
            context_sizes = (
                n_preceding
                + 1
                + np.minimum(
                    words.counts[doc_indices] - width - positions, window_words - width
                )
            )
            yield {
                **{
                    name: values.take(doc_indices)
                    for name, values in doc_columns.items()
                },
                "shingle": hashes[hit_indices],
                "position": positions,
                "context_start": positions - n_preceding,
                "context": to_list_array(
                    hashes[concat_ranges(hit_indices - n_preceding, context_sizes)],
                    context_sizes,
                ),
            }

    occurrence_schema = (
        "shingle long, position long, context_start long, context array<long>"
    )
    return map_text_batches(
        texts,
        scan_batch,
        f"doc_key long, doc_id long, n_words long, {occurrence_schema}",
    )


def _verify(occurrences: DataFrame, prefixes: DataFrame, min_percent: int) -> DataFrame:
    span_size = F.size("shingles")
    n_doc_shingles = F.col("n_words") - F.col("width") + 1
    span_shingles = F.slice(
        "context", (F.col("start") - F.col("context_start") + 1).cast("int"), span_size
    )
    if min_percent == 100:
        # An exact match has the shingle at the same offset as the probe, so only one span needs verifying.
        min_start = max_start = F.col("position") - F.col("offset")
        is_match = span_shingles == F.col("shingles")
    else:
        min_start = F.col("position") - span_size + 1
        max_start = F.col("position")
        is_match = F.col("shared") >= F.col("needed")
    min_start = F.greatest(min_start, F.lit(0))
    max_start = F.least(max_start, F.greatest(n_doc_shingles - span_size, F.lit(0)))

    candidates = occurrences.join(prefixes, "shingle").filter(
        (n_doc_shingles >= F.col("needed")) & (min_start <= max_start)
    )
    spans = candidates.withColumn("start", F.explode(F.sequence(min_start, max_start)))
    matches = spans.withColumn(
        "shared", F.size(F.array_intersect(span_shingles, "shingles"))
    ).filter(is_match)
    return matches.select(
        *("doc_key", "doc_id", "probe", "start"),
        F.least(F.col("start") + span_size + F.col("width") - 1, "n_words").alias(
            "end"
        ),
        (F.col("shared") / F.col("set_size")).alias("containment"),
    )
