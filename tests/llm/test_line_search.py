import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calibrant import storage
from calibrant.llm import line_dedup, line_keys
from calibrant.llm.line_buckets import find_bucket_collisions
from calibrant.llm.line_dedup import (
    FuzzyMatchConfig,
    deduplicate_lines,
    normalize_words,
)
from calibrant.llm.words import Words
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_near_duplicate, words

LINES = ["a", "é 😀 0", *(" ".join(words(size, size)) for size in range(1, 90))]


def test_bucket_groups_share_partitions_without_losing_pairs(spark):
    parallelism = spark.sparkContext.defaultParallelism
    n_pairs = 500

    def bucket_by_modulo(batch):
        return (
            np.arange(len(batch)),
            (batch["line"].to_numpy() % n_pairs * (2**32 + 2)).astype(np.uint64) // 2,
        )

    collisions_df = find_bucket_collisions(
        spark.range(2 * n_pairs).selectExpr("id AS line", "10L AS size"),
        bucket_by_modulo,
        4 * parallelism,
        80,
    )
    assert collisions_df.rdd.getNumPartitions() == parallelism
    assert_same_rows(
        collisions_df.select("line", "other").collect(),
        [(line, line + n_pairs) for line in range(n_pairs)],
    )


def test_lines_are_tokenized_once_across_blocking_passes(monkeypatch):
    span_counts = []
    original_hash_spans = line_keys.hash_spans

    def spy_hash_spans(data, starts, ends):
        span_counts.append(len(starts))
        return original_hash_spans(data, starts, ends)

    monkeypatch.setattr(line_keys, "hash_spans", spy_hash_spans)
    for blocking_pass, _ in line_keys.build_blocking_passes(80):
        blocking_pass(LINES)
    assert span_counts == [sum(len(line.split()) for line in LINES)]


def test_blocking_passes_emit_no_postings_for_lines_over_max_length():
    for blocking_pass, max_length in line_keys.build_blocking_passes(80):
        line_indices, _ = blocking_pass(LINES)
        assert max(len(LINES[i]) for i in line_indices) <= max_length


def test_tokenize_lines_matches_general_tokenizer_on_normalized_lines():
    actual = line_keys.tokenize_lines(pa.array(LINES)[1:])
    expected = Words(pa.array(LINES[1:]))
    assert actual.hashes.tolist() == expected.hashes.tolist()
    assert actual.sizes.tolist() == (expected.ends - expected.starts).tolist()
    assert actual.counts.tolist() == expected.counts.tolist()


@pytest.mark.parametrize("modulus", [1, 4, 83, 255, 256, 257, 65_535, 70_000])
def test_fast_mod_matches_python_modulo(modulus):
    hashes = np.random.default_rng(1).integers(2**64, size=1000, dtype=np.uint64)
    assert line_keys.fast_mod(hashes, modulus).tolist() == [
        value % modulus for value in hashes.tolist()
    ]


def test_coalesces_small_batches_to_target_size():
    batches = [
        pa.record_batch({"line": np.arange(start, start + 10)})
        for start in range(0, 70, 10)
    ]
    coalesced = [
        batch["line"].to_pylist()
        for batch in line_dedup._coalesce_batches(iter(batches), 200)
    ]
    assert coalesced == [list(range(30)), list(range(30, 60)), list(range(60, 70))]


def test_line_counts_when_no_some_or_all_lines_are_removed(spark):
    rows = [
        (1, "alpha\n\nbeta"),
        (2, "beta\ngamma\n"),
        (3, "gamma\nalpha"),
        (4, None),
        (5, ""),
    ]
    result_df = deduplicate_lines(documents(spark, rows)).select(
        "doc.doc_id", "text", "n_lines", "n_removed"
    )
    expected = [
        (1, "alpha\n\nbeta", 2, 0),
        (2, "gamma\n", 2, 1),
        (3, "", 2, 2),
        (4, None, 0, 0),
        (5, "", 0, 0),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_only_candidate_line_texts_remain_stored_after_blocking(
    spark, monkeypatch, tmp_path
):
    lines = [" ".join(words(seed, 30)) for seed in range(100)]
    rows = list(enumerate([*lines, make_near_duplicate(lines[0], 1, 1)]))
    stored_text_counts = []
    original_similar_pairs = line_dedup._similar_pairs

    def spy_similar_pairs(*args):
        step_dfs = map(
            spark.read.parquet, storage.glob(spark, str(tmp_path), "calibrant/step-*")
        )
        stored_text_counts.append(
            sum(df.count() for df in step_dfs if "text" in df.columns)
        )
        return original_similar_pairs(*args)

    monkeypatch.setattr(storage, "shared_folder", lambda session: str(tmp_path))
    monkeypatch.setattr(line_dedup, "_similar_pairs", spy_similar_pairs)
    result_df = deduplicate_lines(documents(spark, rows)).select("doc.doc_id", "text")
    assert_same_rows(result_df.collect(), list(enumerate([*lines, ""])))
    assert 2 <= max(stored_text_counts) < 10


def test_selects_most_frequent_line_as_bucket_leader_without_sort_aggregate(spark):
    members = [
        (7, 1, 50, 0, 1),
        (7, 2, 52, 0, 2**40),
        (7, 3, 54, 1, 9),
        (7, 4, 99, 0, 1),
        (7, 5, 52, -1, 1),
    ]
    hot_members_df = spark.createDataFrame(
        members, "bucket long, line long, size long, simhash long, n long"
    )
    pairs_df = line_dedup._leader_pairs(hot_members_df, FuzzyMatchConfig())
    assert_same_rows(pairs_df.collect(), [(1, 2, 50), (2, 3, 52)])
    assert (
        "SortAggregate" not in pairs_df._jdf.queryExecution().executedPlan().toString()
    )


@given(
    st.lists(
        st.none() | st.text("aZÉé😀 019-\0\t\r\n", max_size=30), min_size=1, max_size=5
    ),
    st.booleans(),
)
@settings(deadline=None, max_examples=500)
def test_line_normalization_matches_regex_reference(texts, use_large_string):
    lines_by_text = [
        re.sub("[0-9]+", "0", (text or "").lower()).split("\n") for text in texts
    ]
    lines = [
        " ".join(re.findall("[a-z0é😀]+", line))
        for text_lines in lines_by_text
        for line in text_lines
    ]
    actual = normalize_words(
        pa.array(["x", *texts], pa.large_string() if use_large_string else pa.string())[
            1:
        ]
    )
    expected = Words(pa.array(lines))
    assert actual.lines.to_pylist() == lines
    assert actual.n_parts.tolist() == list(map(len, lines_by_text))
    assert (actual.hashes.tolist(), actual.offsets.tolist()) == (
        expected.hashes.tolist(),
        expected.offsets.tolist(),
    )
