import random

import numpy as np
import pytest

from calibrant.llm import edit_distance
from calibrant.llm.edit_distance import levenshtein, are_similar_batch
from calibrant.llm.line_keys import compute_minhashes


def generate_pairs_near_threshold(alphabet, length, percent):
    # The mutated strings are synthetic test data. Long gaps push alignments onto the outermost diagonals.
    rng = random.Random(length)
    max_edits = length * (100 - percent) // 100
    for _ in range(300):
        original = rng.choices(alphabet, k=length)
        mutated = list(original)
        n_edits = max(max_edits + rng.randint(-2, 3), 0)
        n_deletions = rng.choice([0, n_edits // 2, n_edits, rng.randint(0, n_edits)])
        mutated[1 : 1 + n_deletions] = []
        mutated[-1:-1] = "#" * (n_edits - n_deletions)
        mutated[0] = mutated[-1] = "!"
        step = rng.choice([1, -1])
        yield "".join(original[::step]), "".join(mutated[::step])


def verdicts(left_texts, right_texts, percent):
    return [
        100 * levenshtein(*pair) <= (100 - percent) * max(map(len, pair))
        for pair in zip(left_texts, right_texts)
    ]


@pytest.mark.parametrize(
    "alphabet", ["a\0", "abcdefghijklmnop é😀", list(map(chr, range(0x4E00, 0x5000)))]
)
@pytest.mark.parametrize("percent", [50, 80, 99, 100])
def test_batch_similarity_is_exact_near_threshold(alphabet, percent):
    for length in (20, 64, 130, 512):
        left_texts, right_texts = map(
            list, zip(*generate_pairs_near_threshold(alphabet, length, percent))
        )
        assert are_similar_batch(left_texts, right_texts, percent).tolist() == verdicts(
            left_texts, right_texts, percent
        )


def test_batch_similarity_distinguishes_colliding_characters():
    # The runs of consecutive code points are synthetic test data.
    left, right = (
        "".join(map(chr, range(start, start + 128))) for start in (0x4E00, 0x4E80)
    )
    assert (
        are_similar_batch([left] * 40, [right, left] * 20, 80).tolist()
        == [False, True] * 20
    )


def test_large_batch_of_same_length_pairs_avoids_scalar_fallback(monkeypatch):
    left_texts, right_texts = map(
        list, zip(*generate_pairs_near_threshold("abcdefghijklmnop é", 300, 80))
    )
    expected = verdicts(left_texts, right_texts, 80)
    monkeypatch.setattr(
        edit_distance,
        "are_similar",
        lambda *pair: pytest.fail("A pair was compared alone"),
    )
    assert 20 < sum(expected) < 280
    assert are_similar_batch(left_texts, right_texts, 80).tolist() == expected


@pytest.mark.parametrize("is_weighted", [False, True])
def test_minhashes_equal_minimum_rank_per_segment(is_weighted):
    rng = np.random.default_rng(1)
    counts = np.array([1, 2, 63, 64, 65, 128, 129, 70_000, 1, 300])
    starts = np.cumsum(counts + 3) - counts
    total = (counts + 3).sum()
    hashes = rng.integers(2**32, size=total, dtype=np.uint32)
    multipliers = np.uint32([3, 2**32 - 1, 0x9E3779B9])
    inverse_weights = (
        (1 / rng.integers(1, 12, total)).astype(np.float32) if is_weighted else None
    )
    ranks = hashes * multipliers[:, None]
    ranks = (
        (ranks.astype(np.float32) * inverse_weights).view(np.uint32)
        if is_weighted
        else ranks
    )
    expected = [
        ranks[:, start : start + count].min(axis=1).tolist()
        for start, count in zip(starts, counts)
    ]
    assert (
        compute_minhashes(
            hashes, starts, counts, multipliers, inverse_weights
        ).T.tolist()
        == expected
    )
