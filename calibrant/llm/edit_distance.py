"""Check whether two strings are within a Levenshtein distance threshold, in near-linear time for similar strings."""

import sys
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from calibrant.llm.words import popcount, counts_to_offsets

# Maximum number of words, across both strings, that the greedy alignment skips to resynchronize.
LOOKAHEAD = 12
# Minimum number of similar-length pairs worth vectorizing, and the batch size in characters.
FEWEST_PAIRS, CHARACTERS_AT_ONCE = 16, 2**19
CELLS, TEXTS_AT_ONCE = 128, 256


def are_similar(text: str, other: str, min_percent: int) -> bool:
    """Return whether the edit distance is at most ``100 - min_percent`` percent of the longer string's length."""
    max_edits = max(len(text), len(other)) * (100 - min_percent) // 100
    if abs(len(text) - len(other)) > max_edits:
        return False
    if _word_alignment_cost(text, other, max_edits) <= max_edits:
        return True
    # Trimming equal-length suffixes never increases the distance, so a prefix check rejects unrelated strings early.
    suffix_len = min(len(text), len(other)) - 2 * max_edits
    if (
        suffix_len > 0
        and levenshtein(text[:-suffix_len], other[:-suffix_len]) > max_edits
    ):
        return False
    return levenshtein(text, other) <= max_edits


def are_similar_batch(
    texts: list[str], others: list[str], min_percent: int
) -> np.ndarray:
    """Evaluate ``are_similar`` for a batch of string pairs."""
    return EncodedTexts([*texts, *others]).similar(
        np.arange(2 * len(texts)).reshape(2, -1), min_percent
    )


class EncodedTexts:
    """Texts dictionary-encoded as small integer character codes (``cells``) for vectorized pairwise comparison.

    Codes collide when there are too many distinct characters. Collisions never increase a distance,
    and affected pairs that pass are rechecked on the original strings.
    """

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = counts_to_offsets(self.sizes)
        # Pad the buffer so that a window of any required width, starting in the last text, stays in bounds.
        self.cells = np.zeros(
            self.offsets[-1] + 3 * self.sizes.max(initial=0) + 128, np.uint8
        )
        code_table = np.zeros(sys.maxunicode + 1, np.uint8)
        next_code = 1
        for batch_start in range(0, len(texts), TEXTS_AT_ONCE):
            joined = "".join(texts[batch_start : batch_start + TEXTS_AT_ONCE])
            code_points = np.frombuffer(
                joined.encode("utf-32-le", "surrogatepass"), "<u4"
            )
            if not (codes := code_table.take(code_points)).all():
                unseen = np.unique(code_points[codes == 0])
                new_codes = next_code + np.arange(len(unseen))
                next_code = next_code + len(unseen)
                code_table[unseen] = np.where(
                    new_codes < CELLS, new_codes, CELLS + new_codes % CELLS
                )
                codes = code_table.take(code_points)
            self.cells[self.offsets[batch_start] :][: len(codes)] = codes
        self.shares_cells = np.zeros(len(texts), bool)
        self.shares_cells[
            self.offsets.searchsorted(np.flatnonzero(self.cells >= CELLS), "right") - 1
        ] = True
        self.cells &= CELLS - 1
        self.n_cells = min(next_code, CELLS)

    def similar(self, pairs: np.ndarray, min_percent: int) -> np.ndarray:
        """Evaluate ``are_similar`` for each pair in a (2, n) array of text indices."""
        pairs = np.where(np.less_equal(*self.sizes[pairs]), pairs, pairs[::-1])
        min_len, max_len = self.sizes[pairs]
        len_diff = max_len - min_len
        max_edits = max_len * (100 - min_percent) // 100

        # Strip common prefixes and suffixes, which do not affect the distance.
        prefix_len = _common_prefix_lengths(self.cells, self.offsets[pairs], min_len)
        starts, trimmed_len = self.offsets[pairs] + prefix_len, min_len - prefix_len
        trimmed_len -= _common_prefix_lengths(
            self.cells[::-1], len(self.cells) - self.offsets[pairs + 1], trimmed_len
        )

        def compute_bounds(indices: np.ndarray, compare_len: np.ndarray) -> np.ndarray:
            return self._bounds(
                starts[:, indices],
                *(
                    arr[indices]
                    for arr in (trimmed_len, len_diff, max_edits, compare_len)
                ),
            )

        # Trimming equal-length suffixes never increases the distance, so a prefix check rejects unrelated texts early.
        is_similar = len_diff <= max_edits
        needs_check = trimmed_len + len_diff > max_edits
        long_pairs = np.flatnonzero(
            is_similar & needs_check & (trimmed_len > 3 * max_edits)
        )
        is_similar[long_pairs] = (
            compute_bounds(long_pairs, 2 * max_edits) <= max_edits[long_pairs]
        )
        candidates = np.flatnonzero(is_similar & needs_check)
        distances = compute_bounds(candidates, trimmed_len)
        is_similar[candidates] = distances <= max_edits[candidates]

        needs_recheck = self.shares_cells[pairs].any(axis=0)
        needs_recheck[candidates[distances < 0]] = True
        for i in np.flatnonzero(is_similar & needs_recheck):
            is_similar[i] = are_similar(
                self.texts[pairs[0, i]], self.texts[pairs[1, i]], min_percent
            )
        return is_similar

    def _bounds(
        self,
        starts: np.ndarray,
        min_len: np.ndarray,
        len_diff: np.ndarray,
        max_edits: np.ndarray,
        compare_len: np.ndarray,
    ) -> np.ndarray:
        """Compute each pair's edit distance over at least its first ``compare_len`` characters.

        Results are exact up to ``max_edits``. Pairs in a batch too small to vectorize get -1.
        """
        bounds = np.full(len(compare_len), -1)
        bucket_lengths = np.ceil(
            2 ** (np.ceil(2 * np.log2(np.maximum(compare_len, 16))) / 2)
        ).astype(np.int64)
        for n_cols in np.unique(bucket_lengths).tolist():
            bucket = np.flatnonzero(bucket_lengths == n_cols)
            bucket = bucket[len_diff[bucket].argsort()]
            n_rows = -(-(n_cols + int(len_diff[bucket[-1]])) // 64) * 64
            for batch in np.array_split(
                bucket, -(-len(bucket) * n_rows // CHARACTERS_AT_ONCE)
            ):
                if len(batch) >= FEWEST_PAIRS:
                    texts = self._cut(starts[0, batch], min_len[batch], n_cols)
                    patterns = self._cut(
                        starts[1, batch], min_len[batch] + len_diff[batch], n_rows
                    )
                    bounds[batch] = _myers_distances(
                        texts, patterns, len_diff[batch], max_edits[batch], self.n_cells
                    )
        return bounds

    def _cut(self, starts: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
        """Return each span's first ``width`` codes as a column. Padding both sides of a pair equally preserves distance."""
        spans = sliding_window_view(self.cells, width)[starts]
        spans *= sliding_window_view(np.arange(2 * width) < width, width)[
            np.maximum(width - sizes, 0)
        ]
        return np.ascontiguousarray(spans.T)


def levenshtein(text: str, other: str) -> int:
    """Compute the exact edit distance by bit-parallel dynamic programming (Myers, JACM 1999), one column per step."""
    for _ in range(2):
        prefix_len = len(commonprefix([text, other]))
        text = text[prefix_len:][::-1]
        other = other[prefix_len:][::-1]
    match_masks: dict[str, int] = {}
    for index, character in enumerate(text):
        match_masks[character] = match_masks.get(character, 0) | 1 << index
    vp = mask = (1 << len(text)) - 1
    vn = 0
    for character in other:
        matches = match_masks.get(character, 0)
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        vp = ((d0 & vp) << 1 | ~(d0 | hp)) & mask
        vn = d0 & hp & mask
    return len(other) + vp.bit_count() - vn.bit_count()


def _common_prefix_lengths(
    codes: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets in the (2, n) array ``starts``, capped at ``limits``."""
    lengths = np.zeros_like(limits)
    active = np.flatnonzero(limits)
    width = 4
    while len(active):
        positions = (starts[:, active] + lengths[active])[..., None] + np.arange(width)
        mismatches = np.not_equal(
            *codes[np.minimum(positions, len(codes) - 1, out=positions)]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch & (lengths[active] < limits[active])]
        width = min(2 * width, CHARACTERS_AT_ONCE // (len(active) + 1) + 1)
    return np.minimum(lengths, limits)


def _myers_distances(
    texts: np.ndarray,
    patterns: np.ndarray,
    len_diff: np.ndarray,
    max_edits: np.ndarray,
    alphabet_size: int,
) -> np.ndarray:
    """Run Myers's algorithm on a batch, comparing each text to a pattern prefix that is ``len_diff`` characters longer.

    Blocks of 64 rows advance together as a wavefront, each one column behind the block above it.
    Only blocks that overlap the diagonal band reachable within ``max_edits`` are computed (Ukkonen, 1985),
    so distances up to ``max_edits`` are exact and larger ones may be overestimated.
    """
    one, msb_shift = np.uint64(1), np.uint64(63)
    n_cols, n_pairs = texts.shape
    blocks = np.arange(len(patterns) // 64)
    table_offsets = alphabet_size * np.arange(len(blocks) * n_pairs).reshape(
        -1, n_pairs
    )
    match_masks = np.zeros(alphabet_size * table_offsets.size, np.uint64)
    for bit in range(64):
        np.add.at(
            match_masks,
            (table_offsets + patterns[bit::64]).ravel(),
            np.uint64(1 << bit),
        )

    # Widen the band by one diagonal so that adjacent blocks overlap even when no edits are allowed.
    upper_band = int((max_edits - len_diff).max()) // 2 + 1
    lower_band = int((max_edits + len_diff).max()) // 2
    start_steps = np.clip(64 * blocks - lower_band, 0, n_cols) + blocks
    stop_steps = np.minimum(64 * (blocks + 1) + upper_band, n_cols) + blocks
    steps = np.arange(stop_steps[-1])
    block_ranges = zip(
        stop_steps.searchsorted(steps, "right").tolist(),
        start_steps.searchsorted(steps, "right").tolist(),
    )

    all_vn, hp_carry, hn_carry = np.zeros((3, len(blocks) + 1, n_pairs), np.uint64)
    all_vp, hp_carry[:] = ~all_vn, one
    for step, (start, end) in enumerate(block_ranges):
        if start == end:
            continue
        active = slice(start, end)
        next_blocks = slice(start + 1, end + 1)
        vp, vn = all_vp[active], all_vn[active]
        matches = (
            match_masks.take(
                table_offsets[active] + texts[step + 1 - end : step + 1 - start][::-1]
            )
            | hn_carry[active]
        )
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        hp_shifted = hp << one | hp_carry[active]
        hn_shifted = hn << one | hn_carry[active]
        np.right_shift(hp, msb_shift, out=hp_carry[next_blocks])
        np.right_shift(hn, msb_shift, out=hn_carry[next_blocks])
        np.bitwise_or(hn_shifted, ~(d0 | hp_shifted), out=vp)
        np.bitwise_and(d0, hp_shifted, out=vn)
        hp_carry[start], hn_carry[start] = one, 0
    row_mask = (
        one
        << np.clip(n_cols + len_diff - 64 * blocks[:, None], 0, 64).astype(np.uint64)
    ) - one
    return n_cols + (
        popcount(all_vp[:-1] & row_mask) - popcount(all_vn[:-1] & row_mask)
    ).sum(axis=0)


def _word_alignment_cost(text: str, other: str, max_edits: int) -> int:
    """Compute an upper bound on edit distance by greedy word alignment, stopping early once it exceeds ``max_edits``."""
    left, right = text.split(" "), other.split(" ")

    def replacement_cost(old: list[str], new: list[str]) -> int:
        return max(sum(map(len, words)) + len(words) for words in (old, new))

    def find_resync_offsets(i: int, j: int) -> tuple[int, int]:
        for total in range(1, LOOKAHEAD + 1):
            for left_skip in range(total + 1):
                if (
                    left[i + left_skip : i + left_skip + 2]
                    == right[j + total - left_skip : j + total - left_skip + 2]
                ):
                    return left_skip, total - left_skip
        return 1, 1

    i = j = cost = 0
    while i < len(left) and j < len(right) and cost <= max_edits:
        if left[i] == right[j]:
            i, j = i + 1, j + 1
        else:
            left_skip, right_skip = find_resync_offsets(i, j)
            cost += replacement_cost(left[i : i + left_skip], right[j : j + right_skip])
            i, j = i + left_skip, j + right_skip
    return cost + replacement_cost(left[i:], right[j:])
