"""Exact Jaccard self-join on word shingles, using grouped prefix filtering (Bouros, Ge and Mamoulis, VLDB 2012).

1. Prune texts with too many unshared shingles to match any other text. Sampling a fixed fraction
   of the hash range is enough to prove this, so only that fraction of all shingles is shuffled.
2. Sort each remaining distinct text's shingles by ascending frequency. Similar sets must share one of
   their first few shingles, the prefix. Shingles unique to one text cannot match and are dropped from it.
3. Group texts that have the same prefix and set size.
4. Apply size and position filters to groups that share a prefix shingle, once for all their members.
5. Verify the members of the remaining group pairs against their full shingle sets.

Each set also has a short parity bitmap (based on Sandes, Teodoro and Melo, 2020). The Hamming distance between
bitmaps is a lower bound on the symmetric difference, which prunes most non-matches before their sets are fetched.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.llm.batches import Columns, map_text_batches, to_list_array
from calibrant.llm.bloom import build_bloom_filter
from calibrant.llm.corpus import (
    document_key,
    deduplicate_by_doc_key,
    dedup_order,
    text_key,
)
from calibrant.llm.linking import (
    find_cross_label_pairs,
    label_connected_components,
    with_bucket_leaders,
)
from calibrant.llm.steps import store
from calibrant.llm.words import Words
from calibrant.operators.joins import lookup_join

PARITY_WORDS = 8
PAIR_SIDES = ("one", "other")
PAIR_DIRECTIONS = (PAIR_SIDES, PAIR_SIDES[::-1])


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for linking texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    becomes a single shingle. Null texts and texts without words have no shingles and are never linked.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if not (self.shingle_words >= 1 and 0 < self.min_percent <= 100):
            raise ValueError(
                f"Shingles must have words and the percentage lie in 1..100: {self}"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words(texts, lower=True)
        shingle_starts, hashes = words.shingles(self.shingle_words)
        hashes_by_text = np.split(
            hashes, np.searchsorted(shingle_starts, words.offsets[1:-1])
        )
        shingle_sets = [
            arr[np.diff(arr, prepend=~arr[:1]) != 0]
            for arr in map(np.sort, hashes_by_text)
        ]
        if (
            short_indices := np.flatnonzero(
                (words.counts > 0) & (words.counts < self.shingle_words)
            )
        ).size:
            full_text_hashes = words.sequence_hashes(words.offsets)
            for i in short_indices:
                shingle_sets[i] = full_text_hashes[i : i + 1]
        return shingle_sets

    def prefix_length(self, size: Column) -> Column:
        """Return k + 1, where k is the number of a set's shingles that a matching set may be missing."""
        return size - F.ceil(size * self.min_percent / 100) + 1

    def is_met(self, overlap: Column, total_size: Column) -> Column:
        """Check the similarity threshold, given the intersection size and the sum of both set sizes."""
        return 100 * overlap >= self.min_percent * (total_size - overlap)

    def is_possible(self, left: Column, right: Column) -> Column:
        """Apply the positional filter to two postings, assuming their shingle is the first that the sets share."""
        return self.is_met(
            F.least(left["remaining"], right["remaining"]), left["size"] + right["size"]
        )

    def fits_parities(self, left: Column, right: Column) -> Column:
        """Check whether two subgroups can match, given the bitwise AND (``all``) and OR (``any``) of each one's bitmaps."""

        def exclusive_bits(entry: Column, other: Column, word: int) -> Column:
            return entry["all"][word].bitwiseAND(F.bitwise_not(other["any"][word]))

        diff_bits = [
            exclusive_bits(left, right, i).bitwiseOR(exclusive_bits(right, left, i))
            for i in range(PARITY_WORDS)
        ]
        total_size = left["size"] + right["size"]
        return self.is_met(
            (total_size - sum(map(F.bit_count, diff_bits))) / 2, total_size
        )


class JaccardJoin:
    """A grouped prefix index over a corpus, used to find similar pairs and connected components.

    ``membership`` has one row per row of ``docs``: doc_key, doc_id, n_shingles and a ``text_key``
    shared by exact duplicates. Long texts are not truncated, the threshold is inclusive,
    repeated rows count as exact duplicates, and empty input yields empty output.
    """

    def __init__(self, docs: DataFrame, config: JaccardConfig = JaccardConfig()):
        self.similarity = config
        texts = docs.select(
            document_key().alias("doc_key"),
            text_key().alias("text_key"),
            "doc_id",
            "text",
        )
        sampled = store(self._sample(texts))
        self.membership = sampled.drop("sample")
        self._sets = store(
            self._whole_sets(texts, store(self._may_have_partners(sampled)))
        )
        prefixes = store(self._prefixes())
        self._members = prefixes.select("group", "text_key", "size")
        self._postings = store(self._post(prefixes))

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts, as text keys ``one`` and ``other`` with their ``jaccard`` score.

        The output grows quadratically with the number of near-duplicates; ``components`` avoids this cost.
        """
        left, right = F.col("one"), F.col("other")
        posting_pairs = self._postings.toDF("bucket", "one").join(
            self._postings.toDF("bucket", "other"), "bucket"
        )
        group_pairs = posting_pairs.filter(
            (left["group"] <= right["group"]) & self.similarity.is_possible(left, right)
        )
        pairs = self._expand(
            group_pairs, self._with_parities(self._members), ["group"]
        ).filter(left != right)
        return self._verify(
            pairs.select(F.least(*PAIR_SIDES), F.greatest(*PAIR_SIDES))
            .toDF(*PAIR_SIDES)
            .distinct()
        )

    def link_counts(self) -> DataFrame:
        """Return ``membership`` with ``n_links``, the number of other rows similar to each row.

        Exact duplicates and repeated rows are counted without generating pairs. Rows without words get 0.
        """
        text_counts = (
            self.membership.filter("n_shingles > 0").groupBy("text_key").count()
        )
        directed_edges = F.array(
            *[
                F.struct(F.col(a).alias("holder"), F.col(b).alias("text_key"))
                for a, b in PAIR_DIRECTIONS
            ]
        )
        neighbors = lookup_join(
            self.links().select(F.inline(directed_edges)),
            text_counts,
            "text_key",
            "inner",
        )
        all_counts = text_counts.union(neighbors.select("holder", "count"))
        totals = all_counts.groupBy("text_key").agg(
            (F.sum("count") - 1).alias("n_links")
        )
        return lookup_join(self.membership, totals, "text_key").fillna({"n_links": 0})

    def components(self) -> DataFrame:
        """Return ``membership`` with ``component_id``, the minimum doc_id in each row's connected component.

        Null ids sort last, so ``component_id`` is null only if all ids in the component are null.
        ``is_first`` flags the row with that id, and ``component_size`` is the component's row count.
        """
        seed_links = store(self._verify(self._leader_pairs()))
        links = seed_links.union(self._verify(self._pairs_across(seed_links))).select(
            *PAIR_SIDES
        )
        nodes = self.membership.withColumn(
            "node", F.expr("IF(n_shingles > 0, text_key, doc_key)")
        )
        nodes = store(label_connected_components(nodes, "node", links))
        component_stats = nodes.groupBy("label").agg(
            F.min(dedup_order()).alias("first"), F.count("*").alias("component_size")
        )
        return lookup_join(nodes, component_stats, "label").select(
            *self.membership.columns,
            F.col("first.doc_id").alias("component_id"),
            "component_size",
            (F.col("first.doc_key") == F.col("doc_key")).alias("is_first"),
        )

    def _sample(self, texts: DataFrame) -> DataFrame:
        """Sample each row's shingles below a hash threshold, at about 1.5 times the fraction a match may be missing."""
        config = self.similarity
        hash_threshold = np.uint64(
            (2**64 - 1) * min(3 * (100 - config.min_percent) + 2, 200) // 200
        )

        def sample_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            shingle_sets = config.sets(batch["text"])
            keys = {name: batch[name] for name in ("doc_key", "text_key", "doc_id")}
            samples = _sets_to_list_array(
                [
                    shingles[: shingles.searchsorted(hash_threshold)]
                    for shingles in shingle_sets
                ]
            )
            yield {
                **keys,
                "n_shingles": list(map(len, shingle_sets)),
                "sample": samples,
            }

        return map_text_batches(
            texts,
            sample_batch,
            "doc_key long, text_key long, doc_id long, n_shingles long, sample array<long>",
        )

    def _may_have_partners(self, sampled: DataFrame) -> DataFrame:
        """Return one doc key per distinct text that has fewer unshared sampled shingles than its prefix length."""
        by_shingle = sampled.select(
            F.explode("sample").alias("shingle"), "text_key"
        ).groupBy("shingle")
        key_ranges = by_shingle.agg(
            F.min("text_key").alias("text_key"), F.max("text_key").alias("last")
        )
        unshared_counts = (
            key_ranges.filter("text_key = last")
            .groupBy("text_key")
            .agg(F.count("*").alias("own"))
        )
        distinct_texts = (
            sampled.filter("n_shingles > 0")
            .groupBy("text_key", "n_shingles")
            .agg(F.min("doc_key").alias("key"))
        )
        is_candidate = F.coalesce("own", F.lit(0)) < self.similarity.prefix_length(
            F.col("n_shingles")
        )
        return (
            distinct_texts.join(unshared_counts, "text_key", "left")
            .filter(is_candidate)
            .select("key")
        )

    def _whole_sets(self, texts: DataFrame, doc_keys: DataFrame) -> DataFrame:
        config = self.similarity
        key_filter = build_bloom_filter(doc_keys)

        def shingle_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            if candidates := batch.take(key_filter(batch["doc_key"].to_numpy())):
                shingle_sets = config.sets(candidates["text"])
                bitmaps = _sets_to_list_array(list(map(_parity_bitmap, shingle_sets)))
                yield {
                    "text_key": candidates["text_key"],
                    "shingles": _sets_to_list_array(shingle_sets),
                    "parity": bitmaps,
                }

        shingled = map_text_batches(
            texts.drop("doc_id"),
            shingle_batch,
            "text_key long, shingles array<long>, parity array<long>",
        )
        return shingled.dropDuplicates(["text_key"])

    def _prefixes(self) -> DataFrame:
        size = F.col("size")
        exploded = self._sets.selectExpr(
            "text_key", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
        )
        frequencies = (
            exploded.groupBy("shingle")
            .agg(F.count("*").alias("frequency"))
            .filter("frequency > 1")
        )
        sorted_shingles = F.sort_array(
            F.collect_list(F.struct("frequency", "shingle"))
        ).alias("shared")
        ordered = (
            lookup_join(exploded, frequencies, "shingle", "inner")
            .groupBy("text_key", "size")
            .agg(sorted_shingles)
        )
        prefix_len = (
            self.similarity.prefix_length(size) - (size - F.size("shared"))
        ).cast("int")
        prefixes = ordered.filter(prefix_len > 0).withColumn(
            "prefix", F.slice("shared", 1, prefix_len)
        )
        return prefixes.select(
            *("text_key", "size"),
            F.xxhash64(size, "prefix.shingle").alias("group"),
            F.col("prefix.shingle").alias("prefix"),
            F.size("shared").cast("long").alias("remaining"),
            (
                F.aggregate("prefix.frequency", F.lit(0.0), lambda acc, x: acc + x)
                / size
            ).alias("typicality"),
        )

    def _post(self, prefixes: DataFrame) -> DataFrame:
        """Build one posting per group and prefix shingle. The text with the highest ``typicality`` is the bucket leader."""
        groups = prefixes.groupBy("group", "size", "prefix", "remaining", "typicality")
        exploded = groups.agg(F.min("text_key").alias("first")).select(
            "*", F.posexplode("prefix")
        )
        remaining = (F.col("remaining") - F.col("pos")).alias("remaining")
        entry = F.struct(
            (-F.col("typicality")).alias("rank"), "first", "group", "size", remaining
        )
        return exploded.select(F.col("col").alias("bucket"), entry.alias("entry"))

    def _leader_pairs(self) -> DataFrame:
        with_leaders = with_bucket_leaders(self._postings, self.similarity.is_possible)
        group_leaders = with_leaders.groupBy(F.col("entry.group").alias("group")).agg(
            F.min("leader")["first"].alias("other")
        )
        pairs = lookup_join(self._members, group_leaders, "group", "inner").select(
            F.col("text_key").alias("one"), "other"
        )
        return pairs.filter("one != other")

    def _pairs_across(self, seed_links: DataFrame) -> DataFrame:
        """Return candidate pairs of texts that ``seed_links`` has not already connected to the same leader."""
        labelled = lookup_join(
            self._members,
            seed_links.select(*PAIR_SIDES).toDF("text_key", "label"),
            "text_key",
        )
        members = store(
            self._with_parities(
                labelled.withColumn("label", F.coalesce("label", "text_key"))
            )
        )
        bitmap_aggs = [
            F.array(
                *[agg_fn(F.col("parity")[word]) for word in range(PARITY_WORDS)]
            ).alias(name)
            for name, agg_fn in (("all", F.bit_and), ("any", F.bit_or))
        ]
        subgroups = members.groupBy("group", "label").agg(*bitmap_aggs)
        postings = lookup_join(
            subgroups, self._postings.select("bucket", "entry.*"), "group", "inner"
        )
        entry = F.struct("group", "label", "size", "remaining", "all", "any").alias(
            "entry"
        )

        def is_candidate_pair(left: Column, right: Column) -> Column:
            return self.similarity.is_possible(
                left, right
            ) & self.similarity.fits_parities(left, right)

        pairs = find_cross_label_pairs(
            store(postings.select("bucket", entry)), is_candidate_pair
        )
        return self._expand(pairs, members, ["group", "label"])

    def _with_parities(self, members: DataFrame) -> DataFrame:
        return members.join(self._sets.select("text_key", "parity"), "text_key")

    def _expand(
        self, pairs: DataFrame, members: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Expand entry pairs into text pairs on ``join_keys``, keeping those that pass the parity bitmap filter."""
        hashed_keys = [
            F.xxhash64(*[F.col(side)[key] for key in join_keys]).alias(f"{side}_part")
            for side in PAIR_SIDES
        ]
        member = F.struct(
            "text_key",
            "size",
            F.col("parity").alias("all"),
            F.col("parity").alias("any"),
        )
        pairs = pairs.select(hashed_keys).distinct()
        for side in PAIR_SIDES:
            keyed_members = members.select(
                F.xxhash64(*join_keys).alias(f"{side}_part"), member.alias(side)
            )
            pairs = lookup_join(pairs, keyed_members, f"{side}_part", "inner")
        candidates = pairs.filter(
            self.similarity.fits_parities(*map(F.col, PAIR_SIDES))
        )
        return candidates.select("one.text_key", "other.text_key").toDF(*PAIR_SIDES)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        for side in reversed(PAIR_SIDES):
            pairs = lookup_join(
                pairs,
                self._sets.drop("parity").toDF(side, f"{side}_set"),
                side,
                "inner",
            )
        overlap = F.size(F.array_intersect("one_set", "other_set")).cast("long")
        total_size = F.size("one_set").cast("long") + F.size("other_set")
        matches = pairs.filter(self.similarity.is_met(overlap, total_size))
        return matches.select(
            "one", "other", (overlap / (total_size - overlap)).alias("jaccard")
        )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return the first row of each connected component, unchanged.

    Texts without words are all kept; repeated rows are deduplicated.
    """
    canonical_keys = (
        JaccardJoin(docs, config)
        .components()
        .filter("is_first")
        .select("doc_key")
        .distinct()
    )
    return (
        deduplicate_by_doc_key(docs)
        .join(canonical_keys, "doc_key", "left_semi")
        .select("doc.*")
    )


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which a bit is set if an odd number of shingles hash to it."""
    n_bits = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount(shingles.view(np.int64) % n_bits, minlength=n_bits) % 2
    ).view(np.int64)


def _sets_to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(arrays), np.array(list(map(len, arrays))))
