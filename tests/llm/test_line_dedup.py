import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from calibrant import storage
from calibrant.llm import line_dedup
from calibrant.llm.edit_distance import are_similar, levenshtein, are_similar_batch
from calibrant.llm.line_buckets import find_bucket_collisions, find_pairs_in_buckets
from calibrant.llm.line_dedup import (
    FuzzyMatchConfig,
    deduplicate_lines,
    normalize_words,
    remove_repeated_lines,
    compute_simhashes,
)
from calibrant.llm.line_keys import deletion_postings
from calibrant.llm.words import mix64
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    find_connected_components,
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    generate_prose,
    words,
)

SHORT_TEXTS = st.text("ab é", max_size=24)


def reference_levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def plain_simhash(line):
    features = mix64(np.unique(normalize_words(pa.array([line])).hashes >> 32) << 32)
    bit_counts = [int((features >> 8 * (n % 8) + n // 8 & 1).sum()) for n in range(64)]
    return int(
        np.packbits([2 * count > len(features) for count in bit_counts]).view(
            np.uint64
        )[0]
    )


def normalized(line):
    return " ".join(
        re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[0-9]+", "0", line.lower()))
    )


def expected_texts(rows, config):
    def are_linked(left, right):
        # An edit affects at most four 4-grams, so most pairs can be pruned without a full comparison.
        max_edits = (
            max(len(distinct_lines[left]), len(distinct_lines[right]))
            * (100 - config.min_percent)
            // 100
        )
        is_candidate = (
            max(len(ngrams[left]), len(ngrams[right]))
            - len(ngrams[left] & ngrams[right])
            <= 4 * max_edits
        )
        return is_candidate and are_similar(
            distinct_lines[left], distinct_lines[right], config.min_percent
        )

    distinct_lines = sorted(
        {normalized(line) for _, text in rows for line in text.split("\n")} - {""}
    )
    ngrams = [
        {line[i : i + 4] for i in range(len(line) - 3)} for line in distinct_lines
    ]
    links = [
        pair
        for pair in combinations(range(len(distinct_lines)), 2)
        if are_linked(*pair)
    ]
    group_by_line = dict(
        zip(distinct_lines, find_connected_components(len(distinct_lines), links))
    )
    seen_groups = set()
    texts = []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            group = group_by_line.get(normalized(line))
            if group is None or group not in seen_groups:
                retained_lines.append(line)
            seen_groups.add(group)
        texts.append((doc_id, "\n".join(retained_lines)))
    return texts, len(links)


@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(0, 100))
@settings(deadline=None, max_examples=1000)
def test_edit_similarity_is_exact(left, right, percent):
    distance = reference_levenshtein(left, right)
    assert levenshtein(left, right) == distance
    assert are_similar(left, right, percent) == (
        100 * distance <= (100 - percent) * max(len(left), len(right))
    )


def test_batch_similarity_matches_scalar_similarity():
    # The corrupted lines are synthetic test data.
    rng = random.Random(1)

    def corrupt_line(line):
        error_rate = rng.random() / 2
        return "".join(
            (
                rng.choice(["", "é", "😀", f"{char}z"])
                if rng.random() < error_rate
                else char
            )
            for char in line
        )

    left_texts = [" ".join(words(seed, seed % 90)) for seed in range(1500)]
    right_texts = list(map(corrupt_line, left_texts))
    for percent in (0, 70, 80, 90, 100):
        expected = [
            are_similar(left, right, percent)
            for left, right in zip(left_texts, right_texts)
        ]
        assert are_similar_batch(left_texts, right_texts, percent).tolist() == expected
    assert are_similar_batch([], [], 80).tolist() == []


def test_simhash_is_bitwise_majority_of_distinct_word_hashes():
    lines = ["", "a", "a a b", " ".join(words(1, 255)), "--", " ".join(words(2, 3000))]
    tokenized = normalize_words(pa.array(lines))
    assert compute_simhashes(tokenized, tokenized.offsets).tolist() == list(
        map(plain_simhash, lines)
    )


def test_deduplication_matches_all_pairs_reference(spark):
    def make_line(doc_id, line_number):
        template = " ".join(words((doc_id + line_number) % 7, 30 + 20 * line_number))
        reordered = " ".join(sorted(template.split()))
        return make_near_duplicate(
            reordered if doc_id % 5 == 0 else template,
            doc_id % 4,
            10 * doc_id + line_number,
        )

    rows = [
        (
            doc_id,
            "\n".join(
                [
                    make_line(doc_id, 0),
                    "",
                    generate_prose(doc_id, 10),
                    make_line(doc_id, 1),
                    make_line(doc_id, 2),
                ]
            ),
        )
        for doc_id in range(100, 220)
    ]
    expected, n_links = expected_texts(rows, FuzzyMatchConfig())
    assert n_links > 200
    assert_same_rows(
        deduplicate_lines(documents(spark, rows))
        .select("doc.doc_id", "text")
        .collect(),
        expected,
    )


def test_groups_similar_lines_regardless_of_simhash_distance(spark):
    # The misspelled and unspaced lines are synthetic test data.
    def add_typos(line):
        return "".join("z" if i % 30 == 3 else char for i, char in enumerate(line))

    lines = [
        " ".join(words(100 * size + variant, size))
        for size in (2, 3, 5, 8, 12, 20, 40, 70)
        for variant in range(8)
    ]
    unspaced = ["".join(words(size, size)) for size in range(3, 40, 4)]
    near_duplicates = [
        make_near_duplicate(line, 1 + line.count(" ") // 10, i + 1)
        for i, line in enumerate(lines)
    ]
    rows = list(
        enumerate(
            [*lines, *unspaced, *near_duplicates, *map(add_typos, lines + unspaced)]
        )
    )
    expected, n_links = expected_texts(rows, FuzzyMatchConfig())
    assert n_links > 120
    assert_same_rows(
        deduplicate_lines(documents(spark, rows))
        .select("doc.doc_id", "text")
        .collect(),
        expected,
    )


def test_verifies_candidate_pairs_in_batches_without_losing_links(spark, monkeypatch):
    lines = [" ".join(words(seed, 30)) for seed in range(60)]
    rows = list(
        enumerate(
            [
                *lines,
                *(make_near_duplicate(line, 1, i + 1) for i, line in enumerate(lines)),
            ]
        )
    )
    batch_sizes = []
    original_similar_pairs = line_dedup._similar_pairs

    def spy_similar_pairs(pairs_df, *args):
        batch_sizes.append(pairs_df.count())
        return original_similar_pairs(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "SMALLEST_PORTION", 1)
    monkeypatch.setattr(line_dedup, "_similar_pairs", spy_similar_pairs)
    expected, n_links = expected_texts(rows, FuzzyMatchConfig())
    assert_same_rows(
        deduplicate_lines(documents(spark, rows))
        .select("doc.doc_id", "text")
        .collect(),
        expected,
    )
    assert max(batch_sizes) < n_links <= sum(batch_sizes)


def test_groups_lines_with_shared_passage_without_enumerating_all_pairs(
    spark, monkeypatch
):
    passage = words(1, 40)
    rows = [
        (doc_id, " ".join(words(doc_id, 12 + doc_id % 14) + passage))
        for doc_id in range(2, 242)
    ]
    batch_sizes = []
    original_similar_pairs = line_dedup._similar_pairs

    def spy_similar_pairs(pairs_df, *args):
        batch_sizes.append(pairs_df.count())
        return original_similar_pairs(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_similar_pairs", spy_similar_pairs)
    expected, _ = expected_texts(rows, FuzzyMatchConfig())
    assert 40 < sum(text == "" for _, text in expected) < 200
    assert_same_rows(
        deduplicate_lines(documents(spark, rows))
        .select("doc.doc_id", "text")
        .collect(),
        expected,
    )
    assert sum(batch_sizes) < 25 * len(rows)


def test_only_retained_lines_remain_on_disk_during_document_rewrite(
    spark, monkeypatch, tmp_path
):
    def list_step_paths():
        return set(storage.glob(spark, str(tmp_path), "calibrant/step-*"))

    monkeypatch.setattr(storage, "shared_folder", lambda session: str(tmp_path))
    initial_paths = list_step_paths()
    rows = [
        (1, generate_prose(1)),
        (2, f"{make_near_duplicate(generate_prose(1), 1, 1)}\n{generate_prose(2)}"),
    ]
    with storage.temporary_steps():
        result_df = remove_repeated_lines(documents(spark, rows))
        assert len(list_step_paths() - initial_paths) == 1
        assert_same_rows(
            result_df.select("doc_id", "text").collect(),
            expected_texts(rows, FuzzyMatchConfig())[0],
        )
    assert list_step_paths() == initial_paths


def test_expands_buckets_into_pairs_except_for_hot_buckets():
    left, right, hot_members = find_pairs_in_buckets(
        np.repeat([-4, 0, 7, 9], [1, 3, 40, 2]), lambda left, right: right != 2
    )
    assert sorted(zip(left.tolist(), right.tolist())) == [(1, 3), (2, 3), (44, 45)]
    assert hot_members.tolist() == list(range(4, 44))


def test_packed_postings_support_ids_and_sizes_wider_than_16_bits(spark):
    sizes = {0: 10, 65_535: 12, 65_536: 60_000, 2**40: 70_000, 2**40 + 1: 500}
    lines_df = spark.createDataFrame(
        list(sizes.items()), "line long, size long"
    ).coalesce(1)
    collisions_df = find_bucket_collisions(
        lines_df,
        lambda batch: (np.arange(len(batch)), np.zeros(len(batch), np.uint64)),
        2,
        80,
    )
    assert_same_rows(
        collisions_df.select("line", "other").collect(), [(0, 65_535), (65_536, 2**40)]
    )


def share_a_bucket(left, right, percent=80):
    line_indices, buckets = deletion_postings([left, right], percent)
    return bool(set(buckets[line_indices == 0]) & set(buckets[line_indices == 1]))


def test_lines_differing_by_one_word_always_share_a_bucket():
    lines = [" ".join(words(size, size)) for size in range(2, 80)]
    assert all(
        share_a_bucket(line, make_near_duplicate(line, 1, seed))
        for line in lines
        for seed in range(12)
    )


@given(
    st.text("abé", min_size=1, max_size=19),
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 2)), max_size=4),
)
@settings(deadline=None, max_examples=500)
def test_similar_short_lines_always_share_a_bucket(original, edits):
    mutated = original
    for position, edit_type in edits:
        mutated = (
            mutated[:position]
            + "z" * (edit_type > 0)
            + mutated[position + (edit_type < 2) :]
        )
    if len(mutated) <= 19 and are_similar(original, mutated, 80):
        assert share_a_bucket(original, mutated)


def test_keeps_first_occurrence_and_preserves_edge_case_rows(spark):
    boilerplate = " ".join(words(1, 200))
    rows = [
        (None, "Page 7 of 9\nOnly here"),
        (
            2,
            f"PAGE 12, of 300!\n\n***\n{boilerplate.replace(' ', ' x ', 1)}\nOwn line\nown line\n",
        ),
        (1, f"Page 1 of 2\r\n{boilerplate}"),
        (3, f"{boilerplate}\n\n"),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows(), clashing=True)
    result_df = remove_repeated_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes

    deduplicated_rows = [(None, "Only here"), (2, "\n***\nOwn line\n"), rows[2]]
    assert_same_rows(
        result_df.collect(),
        documents(spark, deduplicated_rows + make_edge_case_rows(), clashing=True)
        .distinct()
        .collect(),
    )
