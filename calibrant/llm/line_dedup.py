"""Remove exact and near-duplicate lines across the corpus.

Each normalised line gets a 64-bit SimHash of its distinct words. Two hashes that differ in at most
``radius`` bits agree on all but ``radius`` of their blocks, so lines are joined on every such combination
of blocks (Manku, Jain and Das Sarma, WWW 2007). This only catches small edits to long lines, so lines
are also joined on the blocking keys from ``line_keys``, regardless of SimHash. Candidates are verified by
edit similarity, and the first occurrence in each connected component is kept.

Dissimilar lines are never directly linked. Similar lines are always linked if they differ in one word or are
very short. Otherwise recall is high, but drops as edits become more numerous and evenly spread.

Lines are normalised once, and exact duplicates are merged before any join. After candidate generation, text
is retained only for lines with a bucket collision. False-positive candidates grow faster than the corpus, so
pairs are joined to their texts in chunks, each of which frees its disk space before the next starts.
Pairs in hot buckets are never fully materialised: ``line_crowds`` compares their lines block by block.
Documents are shuffled once, for the rewrite, after the search's intermediate data has been cleared from disk.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.llm.arrays import let
from calibrant.llm.batches import Columns, map_text_batches, to_binary_array
from calibrant.llm.bloom import build_bloom_filter
from calibrant.llm.corpus import document_key, deduplicate_by_doc_key, dedup_order
from calibrant.llm.edit_distance import are_similar_batch
from calibrant.llm.line_buckets import find_bucket_collisions
from calibrant.llm.line_crowds import (
    build_hot_groups,
    find_links_in_tiles,
    shuffle_weight,
    assign_tiles,
)
from calibrant.llm.line_keys import Postings, build_blocking_passes, tokenize_lines
from calibrant.llm.steps import outcomes, store, materialize_result
from calibrant.llm.words import (
    NOT_ALPHANUMERIC,
    combine_hashes,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from calibrant.operators.components import connected_components
from calibrant.operators.joins import lookup_join
from calibrant.operators.shaping import union_all

WORD_DELIMITERS = NOT_ALPHANUMERIC.replace(b"\n", b"")
NORMALIZATION_TABLE = bytes.maketrans(
    WORD_DELIMITERS + b"123456789", b" " * len(WORD_DELIMITERS) + b"0" * 9
)
OCCURRENCES_SCHEMA = "doc_key long, doc_id long, number int, n_parts int, size long, simhash long, text string"
LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
# Number of lines whose postings (about 40 per line) are sorted in memory at once.
LINES_PER_GROUP = 25_000
# The stored lines pass through Python several times, so tasks must be large enough to amortise their startup cost.
CHARACTERS_PER_TASK = 2**26
# Bytes of text per comparison batch, large enough that even long lines are batched with others of similar length.
COMPARISON_BATCH_BYTES = 2**24
# Bucket leaders are ranked by one integer: the occurrence count, followed by this many hash bits to break ties.
TIEBREAK_BITS = 32
# Chunk size for comparing pairs: a fraction of the total characters in distinct lines, and its lower bound.
PORTION_SHARE, SMALLEST_PORTION = 1 / 3, 2**26


@dataclass(frozen=True)
class FuzzyMatchConfig:
    """Settings for matching normalised lines as near-duplicates.

    Edit similarity must be at least ``min_percent``. The other fields configure the SimHash search,
    which pairs hashes that agree on all but ``radius`` of ``blocks`` blocks (always true within Hamming
    distance ``radius``) and differ in at most ``max_bits`` bits. The default joins on 10 keys of 26 bits.
    Above a few billion distinct lines, use 6 or 7 blocks, giving 20 keys of 32 bits or 35 keys of 37 bits.

    Normalisation lowercases a line, replaces each number with 0, and collapses each run of ASCII
    punctuation and whitespace into a single space.
    """

    min_percent: int = 80
    blocks: int = 5
    radius: int = 3
    max_bits: int = 10

    def __post_init__(self) -> None:
        if not (0 <= self.radius < self.blocks <= 64 and self.radius <= self.max_bits):
            raise ValueError(
                f"The radius must be below the number of blocks and at most max_bits: {self}"
            )

    def buckets(self, simhashes: np.ndarray) -> Postings:
        """Return one posting per hash and block combination, keyed by the masked hash and the combination's index."""
        block_masks = [
            sum(1 << bit for bit in range(first_bit, 64, self.blocks))
            for first_bit in range(self.blocks)
        ]
        masks = np.array(
            [
                sum(subset)
                for subset in combinations(block_masks, self.blocks - self.radius)
            ],
            np.uint64,
        )
        keys = combine_hashes(
            mix64(simhashes.view(np.uint64)[:, None] & masks), np.arange(len(masks))
        )
        return np.repeat(np.arange(len(simhashes)), len(masks)), keys.ravel()

    def are_close(self, simhash: Column, other: Column) -> Column:
        return F.bit_count(simhash.bitwiseXOR(other)) <= self.max_bits


class NormalizedWords(NamedTuple):
    """Normalised lines, the line count of each text, and a flat array of word hashes with per-line offsets."""

    lines: pa.StringArray
    n_parts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def deduplicate_lines(
    docs: DataFrame, config: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Return each document as a ``doc`` struct with its deduplicated ``text``, ``n_lines`` and ``n_removed``.

    Texts are split on newlines. Each set of duplicates keeps its first occurrence, unchanged, in the
    document with the lowest id (nulls last). Lines without words are always kept and do not count towards
    ``n_lines``, so null and empty texts are returned as is. Long lines are compared in full. Rows with the
    same id and text are deduplicated into one document, and empty input produces empty output.
    """
    texts = docs.select(document_key().alias("doc_key"), "doc_id", "text")
    retained_lines = materialize_result(lambda: _get_retained_lines(texts, config))
    # Only split texts that have lines to remove.
    kept_indices = F.coalesce("kept", F.array())
    parts = F.split("doc.text", "\n")
    n_parts = F.coalesce("n_parts", F.array_size(parts)).cast("long")
    rewritten = let(
        parts,
        lambda all_parts: F.array_join(
            F.transform(kept_indices, lambda i: all_parts[i]), "\n"
        ),
    )
    return (
        deduplicate_by_doc_key(docs)
        .join(retained_lines, "doc_key", "left")
        .select(
            "doc",
            F.when(F.size(kept_indices) < n_parts, rewritten)
            .otherwise(F.col("doc.text"))
            .alias("text"),
            (n_parts - F.coalesce("n_blank", F.lit(0))).alias("n_lines"),
            (n_parts - F.size(kept_indices)).alias("n_removed"),
        )
    )


def remove_repeated_lines(
    docs: DataFrame, config: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Apply ``deduplicate_lines``, updating ``text`` and ``n_chars`` and dropping documents that lose every line."""
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    remaining = deduplicate_lines(docs, config).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return remaining.select(
        F.inline(F.array(F.when(F.col("n_removed") > 0, doc).otherwise(F.col("doc"))))
    )


def compute_simhashes(words: NormalizedWords, offsets: np.ndarray) -> np.ndarray:
    """Compute the SimHash of each segment in ``offsets`` by bitwise majority vote over its distinct word hashes."""
    segment_ids = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
    )
    keys = np.sort(segment_ids << 32 | words.hashes >> 32)
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    features = mix64(keys << 32)
    counts = np.bincount((keys >> 32).view(np.int64), minlength=len(offsets) - 1)

    # Each addition updates eight one-byte counters, so sum at most 255 features at a time to avoid overflow.
    n_chunks = -(-counts // 255)
    starts = np.repeat(counts_to_offsets(counts)[:-1], n_chunks) + 255 * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    lanes = np.stack(
        [
            np.add.reduceat(features >> bit & LOWEST_BIT_OF_EACH_BYTE, starts)
            for bit in range(8)
        ],
        axis=1,
    )
    totals = np.cumsum(
        np.vstack([np.zeros(64, np.uint8), lanes.view(np.uint8)]),
        axis=0,
        dtype=np.int32,
    )
    votes = np.diff(totals[counts_to_offsets(n_chunks)], axis=0)
    return np.packbits(2 * votes > counts[:, None], axis=1).view(np.uint64).ravel()


def normalize_words(texts: pa.Array) -> NormalizedWords:
    """Normalise and tokenise a non-empty array of texts. A null or empty text yields one line without words."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()).fill_null(""), "", "\n"
    )
    offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
    data = np.frombuffer(
        (b"\n" + terminated.buffers()[2][: offsets[-1]]).translate(NORMALIZATION_TABLE),
        np.uint8,
    )
    previous, data = data[:-1], data[1:]
    n_parts = np.diff(np.flatnonzero(data == ord("\n")).searchsorted(offsets))

    is_redundant = (data == ord(" ")) & (previous <= ord(" ")) | (data == ord("0")) & (
        previous == ord("0")
    )
    data = data[~is_redundant]
    sizes = np.diff(np.flatnonzero(data == ord("\n")), prepend=-1)
    lines = pc.ascii_rtrim(to_binary_array(data, sizes).view(pa.string()), " \n")
    words = tokenize_lines(lines)
    has_words = pc.binary_length(lines).to_numpy() > 0
    return NormalizedWords(
        lines,
        n_parts,
        words.hashes[words.sizes > 0],
        counts_to_offsets(words.counts * has_words),
    )


def _fingerprint_lines(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the batch's normalised lines with their positions and SimHashes."""
    words = normalize_words(batch["text"])
    doc_indices = np.repeat(np.arange(len(batch)), words.n_parts)
    yield {
        "doc_key": batch["doc_key"].take(doc_indices),
        "doc_id": batch["doc_id"].take(doc_indices),
        "number": concat_ranges(np.zeros_like(words.n_parts), words.n_parts),
        "n_parts": words.n_parts[doc_indices],
        "size": pc.utf8_length(words.lines),
        "simhash": compute_simhashes(words, words.offsets),
        "text": words.lines,
    }


def _get_retained_lines(texts: DataFrame, config: FuzzyMatchConfig) -> DataFrame:
    """Return the ``kept`` line numbers and the blank and total line counts of each document that retains a line."""
    with outcomes() as store_output:
        lines = store(_distinct_lines(texts), mostly_distinct=True)
        non_blank = lines.filter("size > 0")
        n_lines, n_characters = non_blank.agg(
            F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
        ).first()
        parallelism = lines.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(-(-n_characters // CHARACTERS_PER_TASK), parallelism)
        pairs, hot_members = map(
            store_output, _find_candidates(non_blank.coalesce(n_tasks), n_lines, config)
        )
        candidate_ids = _explode_pair_ids(pairs).union(hot_members.select("line"))
        candidates = store_output(
            _lookup_line_texts(candidate_ids, non_blank.coalesce(n_tasks), "first")
        ).coalesce(n_tasks)
        positions = lines.select(
            "line", "size", "first.doc_key", "first.number", "first.n_parts"
        )
        positions = store_output(positions.coalesce(n_tasks), mostly_distinct=True)
    chunk_size = max(int(n_characters * PORTION_SHARE), SMALLEST_PORTION)
    retained = positions.join(
        _find_near_duplicate_lines(candidates, pairs, hot_members, config, chunk_size),
        "line",
        "left_anti",
    )
    kept_indices = F.sort_array(F.collect_list("number"))
    n_blank = F.count_if(F.col("size") == 0)
    # Repartition first: a document's lines span tasks, so map-side aggregation would only build single-element lists.
    by_document = retained.drop("line").repartition("doc_key").groupBy("doc_key")
    return by_document.agg(
        kept_indices.alias("kept"),
        n_blank.alias("n_blank"),
        F.max("n_parts").alias("n_parts"),
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct normalised ``text`` with a ``line`` id, its ``first`` occurrence and its count ``n``."""
    # Key lines without words by position so that they are never deduplicated.
    key = (
        F.when(F.col("size") > 0, F.xxhash64("text"))
        .otherwise(F.xxhash64("doc_key", "number"))
        .alias("key")
    )
    occurrences = map_text_batches(
        texts, _fingerprint_lines, OCCURRENCES_SCHEMA
    ).groupBy(key, "simhash", "size")
    first = F.min(dedup_order("number", "n_parts")).alias("first")
    deduplicated = occurrences.agg(
        first, F.count("*").alias("n"), F.min("text").alias("text")
    )
    return deduplicated.drop("key").withColumn("line", F.monotonically_increasing_id())


def _find_near_duplicate_lines(
    lines: DataFrame,
    pairs: DataFrame,
    hot_members: DataFrame,
    config: FuzzyMatchConfig,
    chunk_size: int,
) -> DataFrame:
    """Return the ids of all but the earliest line in each connected component of near-duplicates."""
    leader_pairs = store(_leader_pairs(hot_members, config))
    labels = store(
        connected_components(
            _verify(leader_pairs, lines, config.min_percent, chunk_size)
        ).toDF("line", "label")
    )
    hot_links = _find_links_in_hot_groups(
        materialize_result(lambda: _build_labeled_hot_groups(hot_members, labels)),
        lines,
        config,
        chunk_size,
    )

    pair_links = _verify(
        store(_filter_unconnected_pairs(pairs, labels)),
        lines,
        config.min_percent,
        chunk_size,
    )
    components = connected_components(labels.union(hot_links).union(pair_links)).toDF(
        "line", "label"
    )
    members = store(components.join(lines.select("line", "first"), "line"))
    earliest = members.groupBy("label").agg(F.min_by("line", "first").alias("line"))
    return members.select("line").join(earliest, "line", "left_anti")


def _find_candidates(
    lines: DataFrame, n_lines: int, config: FuzzyMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Run all blocking passes, returning distinct candidate pairs and hot bucket members with their count ``n``.

    Only one pass's postings are on disk at a time.
    """
    n_groups = max(
        -(-n_lines // LINES_PER_GROUP),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    hashes, texts = (lines.select("line", "size", name) for name in ("simhash", "text"))

    def build_simhash_postings(batch: pa.RecordBatch) -> Postings:
        return config.buckets(batch["simhash"].to_numpy())

    pass_results = [
        find_bucket_collisions(
            hashes,
            build_simhash_postings,
            n_groups,
            config.min_percent,
            config.max_bits,
        )
    ]
    for postings_fn, max_size in build_blocking_passes(config.min_percent):
        eligible = texts.filter(F.col("size") <= max_size)
        collisions = find_bucket_collisions(
            eligible,
            lambda batch, postings_fn=postings_fn: postings_fn(batch["text"]),
            n_groups,
            config.min_percent,
        )
        pass_results.append(collisions)
    collisions = union_all(
        [store(result, mostly_distinct=True) for result in pass_results]
    )
    pairs = (
        collisions.filter("bucket IS NULL").select("line", "other", "size").distinct()
    )
    hot_members = collisions.filter("bucket IS NOT NULL").drop("other")
    return pairs, hot_members.join(
        lines.filter("n > 1").select("line", "n"), "line", "left"
    ).fillna(1, "n")


def _leader_pairs(hot_members: DataFrame, config: FuzzyMatchConfig) -> DataFrame:
    """Pair each hot bucket's most frequent line with its compatible members. Numeric aggregates avoid a sort."""
    capped_count = F.least("n", F.lit(2 ** (63 - TIEBREAK_BITS) - 1))
    score = F.shiftleft(capped_count, TIEBREAK_BITS) + F.shiftrightunsigned(
        F.xxhash64("line"), 64 - TIEBREAK_BITS
    )
    leader_aggs = [
        F.max_by(name, "claim").alias(f"leader_{name}")
        for name in ("line", "size", "simhash")
    ]
    leaders = hot_members.withColumn("claim", score).groupBy("bucket").agg(*leader_aggs)

    ids, sizes, hashes = (
        (F.col(name), F.col(f"leader_{name}")) for name in ("line", "size", "simhash")
    )
    is_similar_size = 100 * F.least(*sizes) >= config.min_percent * F.greatest(*sizes)
    candidates = lookup_join(hot_members, leaders, "bucket", "inner").filter(
        is_similar_size & config.are_close(*hashes)
    )
    pairs = candidates.select(
        F.least(*ids),
        F.greatest(*ids),
        F.when(ids[0] < ids[1], sizes[0]).otherwise(sizes[1]),
    )
    return pairs.toDF("line", "other", "size").filter("line != other").distinct()


def _build_labeled_hot_groups(hot_members: DataFrame, labels: DataFrame) -> DataFrame:
    return build_hot_groups(
        store(
            lookup_join(hot_members.drop("n"), labels, "line").withColumn(
                "label", F.coalesce("label", "line")
            )
        )
    )


def _find_links_in_hot_groups(
    hot_groups: DataFrame, lines: DataFrame, config: FuzzyMatchConfig, chunk_size: int
) -> DataFrame:
    """Find links between labels in materialised ``hot_groups``, shuffling about ``chunk_size`` characters at a time."""
    weight = hot_groups.agg(F.sum(shuffle_weight())).first()[0] or 0
    n_chunks, links = -(-weight // chunk_size), []
    for chunk_index in range(n_chunks):
        tiled_lines = assign_tiles(hot_groups, chunk_index, n_chunks)
        with_text = lookup_join(
            tiled_lines,
            _lookup_line_texts(tiled_lines.select("line"), lines),
            "line",
            "inner",
        )
        links.append(
            store(
                find_links_in_tiles(
                    with_text, weight // n_chunks, config.min_percent, config.max_bits
                )
            )
        )
    return union_all(links or [hot_groups.select("line", "label")])


def _filter_unconnected_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop pairs whose lines already share a label, since they cannot merge two components."""
    labeled = pairs
    for id_col in ("line", "other"):
        labeled = lookup_join(labeled, labels.toDF(id_col, f"{id_col}_label"), id_col)
    return labeled.filter(
        "coalesce(line_label, line) != coalesce(other_label, other)"
    ).select(pairs.columns)


def _verify(
    pairs: DataFrame, lines: DataFrame, min_percent: int, chunk_size: int
) -> DataFrame:
    """Filter materialised ``pairs`` by edit similarity, in chunks with a total ``size`` of about ``chunk_size``."""
    weight = pairs.agg(F.sum("size")).first()[0] or 0
    n_chunks = -(-weight // chunk_size)
    pair_ids = pairs.select("line", "other")
    chunks = (
        pair_ids.filter(F.pmod(F.xxhash64("line", "other"), F.lit(n_chunks)) == i)
        for i in range(n_chunks)
    )
    return union_all(
        [
            store(_similar_pairs(chunk, lines, min_percent, weight // n_chunks))
            for chunk in chunks
        ]
        or [pair_ids]
    )


def _similar_pairs(
    pairs: DataFrame, lines: DataFrame, min_percent: int, weight: int
) -> DataFrame:
    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, COMPARISON_BATCH_BYTES):
            pair_texts = batch["line_text"].to_pylist(), batch["other_text"].to_pylist()
            yield batch.select(["line", "other"]).filter(
                are_similar_batch(*pair_texts, min_percent)
            )

    line_texts = _lookup_line_texts(_explode_pair_ids(pairs), lines)
    for id_col in ("other", "line"):
        pairs = lookup_join(
            pairs, line_texts.toDF(id_col, f"{id_col}_text"), id_col, "inner"
        )
    n_tasks = max(
        -(-2 * weight // COMPARISON_BATCH_BYTES),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    return pairs.coalesce(n_tasks).mapInArrow(filter_similar, "line long, other long")


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``limit`` bytes."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= limit:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("line", "other")).alias("line"))


def _lookup_line_texts(ids: DataFrame, lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``text`` and ``extra_cols`` for each ``line`` in ``ids``, plus a few Bloom filter false positives."""
    bloom_filter = build_bloom_filter(ids.select(F.xxhash64("line")))
    line_texts = lines.select("line", "text", *extra_cols)

    def apply_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.drop_columns("key").take(bloom_filter(batch["key"].to_numpy()))
            for batch in batches
        )

    return line_texts.withColumn("key", F.xxhash64("line")).mapInArrow(
        apply_bloom_filter, line_texts.schema
    )
