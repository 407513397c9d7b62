"""Blocking keys that match similar lines even when their SimHashes are far apart.

Each function takes at least one line and returns postings: pairs of a line index and a 64-bit
bucket key. Input lines must be distinct, normalised and non-empty.
"""

from collections.abc import Callable
from functools import cache
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from calibrant.llm.words import (
    PREFIX_BYTE_MASKS,
    MULTIPLIERS,
    combine_hashes,
    hash_spans,
    mix64,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)

Texts = pa.StringArray | list[str]
Postings = tuple[np.ndarray, np.ndarray]

# MinHashes form a grid, and a band takes one per row along a slope. With a prime width, two bands share at most one.
GRID_WIDTH, SLOPES = 13, 3
WORDS_PER_BAND = 6
# (n-gram bytes, MinHashes per band, max line bytes). One edit changes a larger fraction of a short line's n-grams.
GRAMS_OF_ALL_LINES = (8, 4, np.inf)
GRAMS_OF_SHORT_LINES = ((5, 5, 240), (4, 5, 80))
LONG_LINE_WORDS, WORD_CLASSES = 24, 4
MAX_DELETION_VARIANTS = 1000
# Batch sizes that keep working arrays in the CPU cache. They do not affect the bucket keys.
FEATURES_AT_ONCE, GRAMS_AT_ONCE = 2**16, 2**14


class TokenizedLines(NamedTuple):
    """The hash and byte length of each word, as in ``Words``, and the word count of each line."""

    hashes: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def build_blocking_passes(
    min_percent: int,
) -> list[tuple[Callable[[Texts], Postings], float]]:
    """Return blocking passes that can run sequentially, each producing about 40 keys per line.

    Each is paired with the line size above which it emits no postings. Only the first tokenizes the lines.
    """

    def word_pass(lines: Texts) -> Postings:
        words = tokenize_lines(lines)
        return _concat_postings(
            [word_minhash_bands(words), deletion_postings(lines, min_percent, words)]
        )

    def short_ngram_pass(lines: Texts) -> Postings:
        return _concat_postings(
            [ngram_minhash_bands(lines, *config) for config in GRAMS_OF_SHORT_LINES]
        )

    return [
        (word_pass, np.inf),
        (lambda lines: ngram_minhash_bands(lines, *GRAMS_OF_ALL_LINES), np.inf),
        (
            short_ngram_pass,
            max(max_line_bytes for _, _, max_line_bytes in GRAMS_OF_SHORT_LINES),
        ),
    ]


def tokenize_lines(lines: Texts) -> TokenizedLines:
    """Split normalised lines on single spaces, which is cheaper than tokenizing arbitrary text."""
    lines = pa.array(lines)
    offsets = counts_to_offsets(pc.binary_length(lines).to_numpy() + 1)
    data = pc.binary_join_element_wise(lines, "", " ").buffers()[
        2
    ].to_pybytes() + bytes(8)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8, offsets[-1]) == ord(" "))
    starts = np.append(0, ends[:-1] + 1)
    return TokenizedLines(
        hash_spans(data, starts, ends),
        ends - starts,
        np.diff(ends.searchsorted(offsets)),
    )


def word_minhash_bands(words: TokenizedLines) -> Postings:
    """Compute word MinHash bands for multi-word edits. Words are weighted by length to mirror edit distance."""
    inverse_weights = (1 / words.sizes).astype(np.float32)
    hashes32 = (words.hashes >> 32).astype(np.uint32)
    starts = counts_to_offsets(words.counts)[:-1]
    return _minhash_bands(
        np.arange(len(starts)),
        hashes32,
        starts,
        words.counts,
        WORDS_PER_BAND,
        inverse_weights,
    )


def ngram_minhash_bands(
    lines: Texts, width: int, band_size: int, max_line_bytes: float
) -> Postings:
    """Compute byte n-gram MinHash bands for edits inside words and for scripts without spaces."""
    lines = pa.array(lines)
    sizes = pc.binary_length(lines).to_numpy() + 2
    line_indices = np.flatnonzero((sizes >= width) & (sizes <= max_line_bytes))
    padded = pc.binary_join_element_wise("", lines.take(line_indices), "", " ")
    offsets = counts_to_offsets(sizes[line_indices])
    windows = np.ndarray(
        offsets[-1], "<u8", padded.buffers()[2].to_pybytes() + bytes(8), strides=1
    )
    hashes32 = np.empty(len(windows), np.uint32)
    for start in range(0, len(windows), GRAMS_AT_ONCE):
        hashes32[start : start + GRAMS_AT_ONCE] = (
            mix64(windows[start : start + GRAMS_AT_ONCE] & PREFIX_BYTE_MASKS[width])
            >> 32
        )
    return _minhash_bands(
        line_indices, hashes32, offsets[:-1], sizes[line_indices] - width + 1, band_size
    )


def deletion_postings(
    lines: Texts, min_percent: int, words: TokenizedLines | None = None
) -> Postings:
    """Hash the deletion variants of each line, so that two kinds of similar lines always share a bucket.

    These are lines that differ by one substituted, inserted or deleted word, and lines short enough
    to enumerate all character deletions: up to 19 characters at 80 percent similarity.
    """
    words = words or tokenize_lines(lines)
    return _concat_postings(
        [
            *_word_deletion_postings(words),
            *_word_class_deletion_postings(words),
            *_char_deletion_postings(lines, min_percent),
        ]
    )


def fast_mod(hashes: np.ndarray, modulus: int) -> np.ndarray:
    """Return ``hashes % modulus`` in the smallest dtype. NumPy division is several times faster than modulo."""
    dtype = np.min_scalar_type(modulus)
    return hashes.astype(dtype) - (hashes // modulus).astype(dtype) * modulus


def _minhash_bands(
    line_indices: np.ndarray,
    hashes32: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    band_size: int,
    inverse_weights: np.ndarray | None = None,
) -> Postings:
    multipliers = (
        mix64(np.arange(1, band_size * GRID_WIDTH + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    minhashes = compute_minhashes(
        hashes32, starts, counts, multipliers, inverse_weights
    )
    slopes, columns = np.divmod(np.arange(SLOPES * GRID_WIDTH), GRID_WIDTH)
    buckets = np.arange(len(columns), dtype=np.uint64)[:, None].repeat(
        len(line_indices), axis=1
    )
    for row, row_minhashes in enumerate(
        np.split(minhashes.astype(np.uint64, order="C"), band_size)
    ):
        buckets *= MULTIPLIERS[0]
        buckets += row_minhashes[(columns + slopes * row) % GRID_WIDTH]
    return np.tile(line_indices, len(columns)), mix64(buckets.ravel())


def compute_minhashes(
    hashes32: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    multipliers: np.ndarray,
    inverse_weights: np.ndarray | None,
) -> np.ndarray:
    """Return the minimum product per odd multiplier and segment of ``hashes32``, scaled by any ``inverse_weights``.

    Segments must be ordered, non-empty and non-overlapping.
    """
    # Fill each gap with a feature of the preceding segment, so the reduction needs only start offsets.
    ends, products = starts + counts, hashes32.copy()
    gaps = starts[1:] - ends[:-1]
    gap_indices = concat_ranges(ends[:-1], gaps)
    source_indices = np.repeat(starts[:-1], gaps)
    products[gap_indices] = products[source_indices]
    if inverse_weights is not None:
        inverse_weights = inverse_weights.copy()
        inverse_weights[gap_indices] = inverse_weights[source_indices]

    # Odd numbers are invertible modulo 2**32, so each product can be computed in place from the previous one.
    ratios = multipliers * np.array(
        [pow(multiplier, -1, 2**32) for multiplier in [1, *multipliers[:-1].tolist()]],
        np.uint32,
    )
    minhashes = np.empty((len(multipliers), len(starts)), np.uint32)
    batch_starts = np.flatnonzero(
        np.diff(starts // FEATURES_AT_ONCE, prepend=-1)
    ).tolist()
    for first, stop in pairwise([*batch_starts, len(starts)]):
        bounds = slice(starts[first], ends[stop - 1])
        segment_starts = starts[first:stop] - starts[first]
        ranks = products[bounds]
        weighted = np.empty_like(ranks, np.float32)
        for ratio, row in zip(ratios, minhashes[:, first:stop]):
            ranks *= ratio
            if inverse_weights is not None:
                weighted[:] = ranks
                weighted *= inverse_weights[bounds]
            np.minimum.reduceat(
                ranks if inverse_weights is None else weighted.view(np.uint32),
                segment_starts,
                out=row,
            )
    return minhashes


def _word_deletion_postings(words: TokenizedLines) -> list[Postings]:
    """Hash each line of up to ``LONG_LINE_WORDS`` words, and every non-empty variant with one word deleted."""
    line_indices = np.flatnonzero(words.counts <= LONG_LINE_WORDS)
    counts = words.counts[line_indices]
    hashes = words.hashes[
        concat_ranges(counts_to_offsets(words.counts)[line_indices], counts)
    ]
    offsets = counts_to_offsets(counts)
    positions = concat_ranges(np.ones_like(counts), counts)
    positional_hashes = combine_hashes(hashes, positions)
    shifted_hashes = combine_hashes(hashes, positions - 1)
    prefix_sums = np.cumsum(positional_hashes) - positional_hashes
    shifted_sums = np.cumsum(shifted_hashes)
    variant_hashes = (
        prefix_sums
        - shifted_sums
        + np.repeat(shifted_sums[offsets[1:] - 1] - prefix_sums[offsets[:-1]], counts)
    )
    is_deletable = np.repeat(counts > 1, counts)
    return [
        (line_indices, segment_sums(positional_hashes, offsets)),
        (np.repeat(line_indices, counts)[is_deletable], variant_hashes[is_deletable]),
    ]


def _word_class_deletion_postings(words: TokenizedLines) -> list[Postings]:
    """Hash long lines minus each pair of word classes (the old word's and the new word's), which needs fewer buckets."""
    line_indices = np.flatnonzero(words.counts >= LONG_LINE_WORDS)
    classes = fast_mod(words.hashes, WORD_CLASSES)
    sums = np.zeros((len(words.counts), WORD_CLASSES), np.uint64)
    np.add.at(
        sums.ravel(),
        np.repeat(np.arange(0, sums.size, WORD_CLASSES), words.counts) + classes,
        words.hashes,
    )
    return [
        (line_indices, sum(remaining_sums))
        for remaining_sums in combinations(sums[line_indices].T, WORD_CLASSES - 2)
    ]


def _char_deletion_postings(lines: Texts, min_percent: int) -> list[Postings]:
    """Hash subsequences of short lines. Similar lines share one covering ``min_percent`` percent of the longer line."""
    lines = pa.array(lines)
    sizes = pc.utf8_length(lines).to_numpy()
    postings = []
    for size, subsequences in _subsequence_indices(min_percent):
        if len(line_indices := np.flatnonzero(sizes == size)):
            code_points = np.array(
                [list(map(ord, line)) for line in lines.take(line_indices).to_pylist()],
                np.uint64,
            )
            buckets = np.ones((len(line_indices), len(subsequences)), np.uint64)
            for positions in subsequences.T:
                buckets = combine_hashes(buckets, code_points[:, positions])
            postings.append(
                (np.repeat(line_indices, len(subsequences)), buckets.ravel())
            )
    return postings


@cache
def _subsequence_indices(min_percent: int) -> list[tuple[int, np.ndarray]]:
    """Return short line lengths, each with the indices of all subsequences of a length that similar lines must share."""
    shapes = set()
    for longer_size in range(1, 64):
        shared_size = -(-longer_size * min_percent // 100)
        if comb(longer_size, shared_size) > MAX_DELETION_VARIANTS:
            break
        shapes |= {(size, shared_size) for size in range(shared_size, longer_size + 1)}
    return [
        (size, np.array(list(combinations(range(size), shared_size)), int))
        for size, shared_size in sorted(shapes)
    ]


def _concat_postings(parts: list[Postings]) -> Postings:
    line_indices, buckets = zip(*parts)
    return np.concatenate(line_indices), np.concatenate(buckets)
