import random
from itertools import combinations

import numpy as np
import pytest

from calibrant.llm import line_crowds
from calibrant.llm.edit_distance import are_similar
from calibrant.llm.line_crowds import (
    build_hot_groups,
    find_links_in_tiles,
    find_spanning_links,
    assign_tiles,
)
from calibrant.llm.steps import store
from tests.llm.corpora import find_connected_components, make_near_duplicate, words


@pytest.mark.parametrize("block_weight", [2_000, line_crowds.BLOCK_WEIGHT])
def test_tiled_components_match_all_pairs_comparison_per_bucket(
    spark, monkeypatch, block_weight
):
    monkeypatch.setattr(line_crowds, "BLOCK_WEIGHT", block_weight)
    rng, lines = random.Random(1), range(240)
    texts = [
        make_near_duplicate(" ".join(words(max(line, 41) // 3, 20)), 1, line + 1)
        for line in lines
    ]
    labels = [0 if line < 38 else line for line in lines]
    buckets = [rng.sample(lines[:100], 60) for _ in range(6)] + [
        rng.sample(lines[100:], 30) for _ in range(9)
    ]
    bucket_simhashes = [
        {line: rng.getrandbits(20 * (i % 2)) for line in bucket}
        for i, bucket in enumerate(buckets)
    ]
    expected = [
        (left, right)
        for simhashes in bucket_simhashes
        for left, right in combinations(simhashes, 2)
        if (simhashes[left] ^ simhashes[right]).bit_count() <= 10
        and are_similar(texts[left], texts[right], 80)
    ]
    members = [
        (i, line, labels[line], len(texts[line]), simhashes[line])
        for i, simhashes in enumerate(bucket_simhashes)
        for line in simhashes
    ]
    texts_df = spark.createDataFrame(list(enumerate(texts)), "line long, text string")

    hot_groups_df = store(
        build_hot_groups(
            spark.createDataFrame(
                members, "bucket long, line long, label long, size long, simhash long"
            )
        )
    )
    links_by_round = [
        find_links_in_tiles(
            assign_tiles(hot_groups_df, round_index, 2).join(texts_df, "line"),
            0,
            80,
            10,
        )
        for round_index in range(2)
    ]
    links = [tuple(row) for links_df in links_by_round for row in links_df.collect()]
    known_links = list(enumerate(labels))
    assert len(links) > 50
    assert find_connected_components(
        len(lines), known_links + links
    ) == find_connected_components(len(lines), known_links + expected)


def test_near_duplicate_links_form_spanning_tree():
    texts = [
        make_near_duplicate(" ".join(words(1, 40)), 1, seed) for seed in range(1, 51)
    ]
    pairs = np.array(list(combinations(range(50), 2))).T
    links = find_spanning_links([pairs], np.arange(50), texts, 80)
    assert len(links) == 49
    assert set(find_connected_components(50, links)) == {0}
