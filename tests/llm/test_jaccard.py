import random
import re
import string
from itertools import combinations

import pytest

from calibrant.llm.jaccard import JaccardJoin, JaccardConfig, drop_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    find_connected_components,
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    generate_prose,
    words,
)

PASSAGE = generate_prose(1, 60)
LONG = words(2, 400)
ROWS = [
    # Near duplicates with varying similarity to an original that is not in the corpus.
    *[
        (100 + seed, make_near_duplicate(generate_prose(3, 150), 1 + seed % 6, seed))
        for seed in range(60)
    ],
    # A transitive chain whose first and last documents do not overlap.
    *[(299 - step, " ".join(LONG[8 * step : 8 * step + 100])) for step in range(30)],
    # A shared passage followed by unique suffixes of increasing length.
    *[
        (300 + suffix_len, f"{PASSAGE} {generate_prose(300 + suffix_len, suffix_len)}")
        for suffix_len in range(0, 40, 2)
    ],
    # Sets of 40, 50 and 51 shingles: the first pair is exactly at the similarity threshold.
    (400, " ".join(words(4, 44))),
    (401, " ".join(words(4, 54))),
    (402, " ".join(words(5, 44))),
    (403, " ".join(words(5, 55))),
    (500, "Two words"),
    (501, "two\tWORDS\n"),
    (502, "words two"),
    (503, "É a"),
    (504, "é a"),
    (505, "ha " * 9),
    (506, "ha " * 5),
    (507, "ha " * 4),
    (508, make_near_duplicate(generate_prose(9004, 30_000), 50, 1)),
    (509, ""),
    (None, PASSAGE),
    *make_edge_case_rows(),
]


def shingle_set(text, width):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_similar_pairs(rows, config):
    shingle_sets = [shingle_set(row[1], config.shingle_words) for row in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if (overlap := len(left & right))
        and 100 * overlap >= config.min_percent * (len(left) + len(right) - overlap)
    ]
    return shingle_sets, edges


def expected_components(rows, config):
    shingle_sets, edges = brute_force_similar_pairs(rows, config)
    labels = find_connected_components(len(rows), edges)
    min_doc_ids = {}
    for label, row in zip(labels, rows):
        if row[0] is not None:
            min_doc_ids[label] = min(row[0], min_doc_ids.get(label, row[0]))
    return [
        (row[0], len(shingles), min_doc_ids.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def assert_components(join, rows):
    result = join.components().select("doc_id", "n_shingles", "component_id")
    assert_same_rows(result.collect(), expected_components(rows, join.similarity))


@pytest.fixture(scope="module")
def join(spark):
    return JaccardJoin(documents(spark, ROWS, clashing=True))


def test_components_match_brute_force(join):
    expected = expected_components(ROWS, JaccardConfig())
    assert_components(join, ROWS)
    assert {
        (299, 96, 270),
        (401, 50, 400),
        (403, 51, 403),
        (501, 1, 500),
        (509, 0, 509),
    } <= set(expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark, join):
    hashed_df = documents(spark, ROWS).selectExpr("text", "xxhash64(text)")
    hash_by_text = dict(hashed_df.collect())
    shingle_sets, edges = brute_force_similar_pairs(ROWS, JaccardConfig())
    expected = {
        (
            *sorted((hash_by_text[ROWS[i][1]], hash_by_text[ROWS[j][1]])),
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in edges
        if ROWS[i][1] != ROWS[j][1]
    }
    assert_same_rows(join.links().collect(), list(expected))


def test_dense_overlaps_at_a_low_threshold(spark):
    rng = random.Random(7)
    config = JaccardConfig(shingle_words=1, min_percent=55)
    rows = [
        (n, " ".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 12))))
        for n in range(200)
    ]
    assert_components(JaccardJoin(documents(spark, rows), config), rows)


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs in each verification round."""
    original_verify, counts = JaccardJoin._verify, []
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda self, pairs: counts.append(pairs.count())
        or original_verify(self, pairs),
    )
    return counts


def test_prunes_most_borderline_pairs_before_verification(spark, verified):
    rows = [
        (seed, make_near_duplicate(generate_prose(8, 150), 2 + seed % 2, seed))
        for seed in range(400)
    ]
    assert_components(JaccardJoin(documents(spark, rows)), rows)
    assert sum(verified) < 0.1 * len(rows) ** 2 / 2


def test_deduplicates_large_cluster_with_linear_verification_cost(spark, verified):
    original = generate_prose(5, 300)
    near_duplicates = [
        (10 + seed, make_near_duplicate(original, seed % 3, seed))
        for seed in range(900)
    ]
    other_rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, generate_prose(6)),
        (4, generate_prose(6)),
        (None, original),
    ]
    docs = documents(spark, near_duplicates + other_rows, clashing=True)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 2, 3, 4, 10]
    assert sum(verified) < 2 * len(near_duplicates)


def test_link_counts_include_exact_duplicates_of_neighbors(spark):
    # Each window has 100 shingles. Adjacent windows share 90; the first and last share only 80 of 120.
    first, middle, last = (
        " ".join(f"w{n}" for n in range(start, start + 104)) for start in (0, 10, 20)
    )
    rows = [
        (1, first),
        (2, first),
        (2, first),
        (3, middle),
        (None, last),
        (4, "alone"),
        (5, ""),
        (6, ""),
        (7, None),
    ]
    counts = (
        JaccardJoin(documents(spark, rows, clashing=True))
        .link_counts()
        .select("doc_id", "n_links")
    )
    assert_same_rows(
        counts.collect(),
        [(1, 3), (2, 3), (2, 3), (3, 4), (None, 1), (4, 0), (5, 0), (6, 0), (7, 0)],
    )
