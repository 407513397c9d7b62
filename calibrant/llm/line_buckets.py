"""Find lines that share a bucket, shuffling eight bytes per posting.

Most buckets contain a single line, so postings are packed into binary blobs, which are far cheaper to shuffle
than one row each. A blob covers one *page* of consecutive line ids and stores the page number once. Each posting
holds 32 bits of bucket hash, a 16-bit offset within the page and a 16-bit line size. Rare hash collisions within
a group only add candidates, as do sizes over 16 bits, which are all clamped to the same value.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from calibrant.llm.batches import arrow_schema, slice_bounds, to_batch, to_binary_array
from calibrant.llm.line_keys import Postings, fast_mod
from calibrant.llm.words import popcount, concat_ranges

PostingsFunction = Callable[[pa.RecordBatch], Postings]

PACKED_POSTINGS_SCHEMA = "group int, page long, postings binary"
COLLISIONS_SCHEMA = "line long, other long, bucket long, size long, simhash long"
LARGEST_SIZE, UPPER_HALF = 2**16 - 1, -(2**32)
POSTINGS_PER_FLUSH = 2**21
# Each task processes several bucket groups sequentially to amortise the cost of starting a Python task.
GROUPS_PER_TASK = 4
# A bucket that exceeds either limit is hot, and its members are emitted instead of its pairs.
MAX_MEMBERS, MAX_PAIRS_PER_MEMBER = 1024, 3


def find_bucket_collisions(
    lines: DataFrame,
    postings_fn: PostingsFunction,
    n_groups: int,
    min_percent: int,
    max_bits: int | None = None,
) -> DataFrame:
    """Find the lines that ``postings_fn`` assigns to the same bucket.

    ``lines`` needs a ``size`` column and mostly consecutive ``line`` ids. Each output row is either a
    candidate pair with ``line < other`` or a single ``line`` of a hot ``bucket``. Pairs are dropped if the
    smaller size is under ``min_percent`` percent of the larger, or if their ``simhash`` Hamming distance
    exceeds ``max_bits``. Without ``max_bits``, that check is skipped and ``simhash`` is returned as 0.
    Buckets are partitioned into ``n_groups`` groups, each of which is sorted in memory.
    """
    packed_schema = arrow_schema(PACKED_POSTINGS_SCHEMA)
    collisions_schema = arrow_schema(COLLISIONS_SCHEMA)
    width = 1 if max_bits is None else 2
    n_tasks = max(
        -(-n_groups // GROUPS_PER_TASK),
        lines.sparkSession.sparkContext.defaultParallelism,
    )

    def pack_batch(batch: pa.RecordBatch) -> pa.BinaryArray:
        """Pack a batch's postings into one blob per group. Sorting per batch keeps the data in the CPU cache."""
        line_indices, buckets = postings_fn(batch)
        low_bits = (batch["line"].to_numpy() & 0xFFFF) << 16 | np.minimum(
            batch["size"].to_numpy(), LARGEST_SIZE
        )
        fields = (
            [low_bits] if max_bits is None else [low_bits, batch["simhash"].to_numpy()]
        )
        postings = np.stack(fields, axis=1).take(line_indices, axis=0)
        postings[:, 0] |= buckets.view(np.int64) & UPPER_HALF
        group_ids = fast_mod(buckets, n_groups)
        blob_sizes = 8 * width * np.bincount(group_ids, minlength=n_groups)
        return to_binary_array(
            postings.take(group_ids.argsort(kind="stable"), axis=0), blob_sizes
        )

    def merge_blobs(page: int, packed: list[pa.BinaryArray]) -> pa.RecordBatch:
        merged = pc.binary_join_element_wise(*packed, b"")
        group_ids = np.flatnonzero(pc.binary_length(merged).to_numpy())
        blobs = merged.take(group_ids)
        return to_batch(
            {
                "group": group_ids,
                "page": np.full(len(group_ids), page),
                "postings": blobs,
            },
            packed_schema,
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_page, buffer, n_postings = 0, [], 0
        for page, batch in _slice_by_page(batches):
            if buffer and (page != current_page or n_postings >= POSTINGS_PER_FLUSH):
                yield merge_blobs(current_page, buffer)
                buffer, n_postings = [], 0
            buffer.append(pack_batch(batch))
            current_page = page
            n_postings = n_postings + buffer[-1].total_values_length // (8 * width)
        if buffer:
            yield merge_blobs(current_page, buffer)

    def find_group_collisions(group_key: tuple, packed: pa.Table) -> pa.Table:
        buckets, ids, postings = _get_colliding_postings(packed, width)
        sizes = postings[:, 0] & LARGEST_SIZE
        hashes = np.zeros_like(ids) if max_bits is None else postings[:, 1]

        def are_compatible(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair_sizes = sizes[left], sizes[right]
            size_mask = 100 * np.minimum(*pair_sizes) >= min_percent * np.maximum(
                *pair_sizes
            )
            return (
                size_mask
                if max_bits is None
                else size_mask & (popcount(hashes[left] ^ hashes[right]) <= max_bits)
            )

        left, right, hot_indices = find_pairs_in_buckets(buckets, are_compatible)
        bucket_ids = buckets[hot_indices] + (group_key[0].as_py() << 32)
        pairs = {"line": ids[left], "other": ids[right], "size": sizes[left]}
        members = {
            "line": ids[hot_indices],
            "bucket": bucket_ids,
            "size": sizes[hot_indices],
            "simhash": hashes[hot_indices],
        }
        return pa.Table.from_batches(
            [to_batch(columns, collisions_schema) for columns in (pairs, members)]
        )

    partitioned = lines.mapInArrow(
        pack_partition, PACKED_POSTINGS_SCHEMA
    ).repartitionById(n_tasks, "group")
    return partitioned.groupBy("group").applyInArrow(
        find_group_collisions, COLLISIONS_SCHEMA
    )


def find_pairs_in_buckets(
    buckets: np.ndarray, are_compatible: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices into sorted ``buckets``: left and right sides of compatible pairs, and all hot bucket members."""
    _, starts, counts = np.unique(buckets, return_index=True, return_counts=True)
    bucket_indices = np.repeat(np.arange(len(counts)), counts)
    ends = np.repeat(starts + counts, counts)
    pair_budget = np.where(counts > MAX_MEMBERS, -1, MAX_PAIRS_PER_MEMBER * counts)
    active = np.arange(len(buckets))
    offset = 1
    pair_batches = [np.zeros((2, 0), np.int64)]
    while len(
        active := active[
            (active + offset < ends[active])
            & (pair_budget[bucket_indices[active]] >= 0)
        ]
    ):
        left = active[are_compatible(active, active + offset)]
        np.subtract.at(pair_budget, bucket_indices[left], 1)
        pair_batches.append(np.stack([left, left + offset]))
        offset += 1
    is_hot = pair_budget[bucket_indices] < 0
    pairs = np.concatenate(pair_batches, axis=1)
    return *pairs[:, ~is_hot[pairs[0]]], np.flatnonzero(is_hot)


def _slice_by_page(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(page, slice)`` tuples, where each slice has a bounded size and covers a single page."""
    for batch in batches:
        pages = batch["line"].to_numpy() >> 16
        starts = np.flatnonzero(np.diff(pages, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(pages)]):
            page_batch = batch[start:end]
            yield from (
                (int(pages[start]), page_batch[bounds])
                for bounds in slice_bounds(page_batch["size"])
            )


def _get_colliding_postings(
    packed: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket, line id and fields of each distinct posting in a repeated bucket, sorted by bucket and id."""
    blobs = [blob.as_buffer() for blob in packed["postings"]]
    postings = np.frombuffer(b"".join(blobs), np.int64).reshape(-1, width)
    ends = np.cumsum([len(blob) // (8 * width) for blob in blobs])
    # Sorting values with their index packed into the low bits is several times faster than argsort.
    sort_keys = postings[:, 0] & UPPER_HALF
    sort_keys |= np.arange(len(postings), dtype=np.uint32)
    sort_keys.sort()
    sorted_buckets = sort_keys.view("<i4")[1::2]
    is_repeat = sorted_buckets[1:] == sorted_buckets[:-1]
    colliding = (
        sort_keys[np.append(is_repeat, False) | np.append(False, is_repeat)]
        & 0xFFFFFFFF
    )
    postings = postings[colliding]
    pages = packed["page"].to_numpy()[ends.searchsorted(colliding, "right")]
    buckets = postings[:, 0] >> 32
    ids = pages << 16 | postings[:, 0] >> 16 & 0xFFFF
    order = np.lexsort((ids, buckets))
    order = order[
        (np.diff(buckets[order], prepend=0) != 0)
        | (np.diff(ids[order], prepend=-1) != 0)
    ]
    return buckets[order], ids[order], postings[order]
