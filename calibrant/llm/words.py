"""Split batches of text into words, lines and shingles, stored as NumPy arrays of offsets and 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the multipliers of SplitMix64 (Steele, Lea and Flood, OOPSLA 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values ^= values >> 27
    values *= MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer to produce a new hash."""
    return mix64(hashes + values.astype(np.uint64) * GOLDEN_RATIO_64)


def popcount(values: np.ndarray) -> np.ndarray:
    """Count the set bits in each 64-bit value."""
    return np.bitwise_count(values.view(np.uint64)).astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``. Empty segments sum to 0."""
    prefix_sums = np.cumsum(np.concatenate([np.zeros(1, values.dtype), values]))
    return prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte blocks. ``data`` must have at least 8 bytes of padding after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = ends - starts
    hashes = mix64(blocks[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    block_indices = concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    offsets = np.repeat(starts[long_spans], extra_blocks) + 8 * block_indices
    values = (
        blocks[offsets]
        & PREFIX_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], extra_blocks) - offsets, 8)
        ]
    )
    hashes[long_spans] += segment_sums(
        combine_hashes(mix64(values), block_indices), counts_to_offsets(extra_blocks)
    )
    return combine_hashes(hashes, lengths)


class Lines(NamedTuple):
    """Per-line arrays: text index, line number within the text, start and end byte offsets, and word offsets."""

    owners: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Words:
    """The words of a batch of texts, flattened into one sequence. Null texts have no words.

    ``data`` holds the UTF-8 texts, each preceded by a newline. Word ``w`` is ``data[starts[w]:ends[w]]``,
    and text ``t`` contains words ``offsets[t]:offsets[t + 1]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"\n".join([b"", *encoded, b" " * 8])
        self.data = data.lower() if lower else data
        self.text_starts = (
            counts_to_offsets(np.array([len(text) + 1 for text in encoded])) + 1
        )

        in_word = self.flags(bytes(code not in separators for code in range(256)))
        self.starts, self.ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(encoded)), self.counts)
        self.hashes = hash_spans(self.data, self.starts, self.ends)

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask over the bytes of ``data`` using a 256-entry lookup table of zeros and ones."""
        return np.frombuffer(self.data.translate(table), bool)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``width``-word shingle. Shingles never cross text boundaries."""
        count = max(len(self.hashes) - width + 1, 0)
        hashes = self.hashes[:count].copy()
        for offset in range(1, width):
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[offset : offset + count]
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[width - 1 :])
        return start_indices, mix64(hashes[start_indices])

    def sequence_hashes(self, offsets: np.ndarray) -> np.ndarray:
        """Return an order-sensitive hash of the words in each segment. The segments must cover all words."""
        counts = np.diff(offsets)
        return segment_sums(
            combine_hashes(self.hashes, concat_ranges(np.ones_like(counts), counts)),
            offsets,
        )

    def lines(self) -> Lines:
        """Split the texts on newlines. An empty text produces one empty line."""
        newlines = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        counts = np.diff(np.searchsorted(newlines, self.text_starts))
        text_indices = np.repeat(np.arange(len(counts)), counts)
        line_numbers = concat_ranges(np.zeros_like(counts), counts)
        return Lines(
            text_indices,
            line_numbers,
            newlines[:-1] + 1,
            newlines[1:],
            np.searchsorted(self.starts, newlines),
        )
