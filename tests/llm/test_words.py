import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from calibrant.llm.arrays import running_totals
from calibrant.llm.batches import slice_bounds
from calibrant.llm.bloom import build_bloom_filter
from calibrant.llm.steps import STEP_SETTINGS, store
from calibrant.llm.words import Words

TEXTS = st.lists(st.none() | st.text("ab\x00é \n\t", max_size=60), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_lines_match_python_splitting(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [
        (i, word)
        for i, text in enumerate(texts)
        for word in re.findall(r"[^ \n\t]+", text or "")
    ]
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert list(zip(words.owners, actual)) == expected
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )

    lines = words.lines()
    actual = [
        (i, line_number, words.data[start:end].decode())
        for i, line_number, start, end in zip(*lines[:4])
    ]
    assert actual == [
        (i, *line)
        for i, text in enumerate(texts)
        for line in enumerate((text or "").split("\n"))
    ]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingles_stay_within_documents_and_hash_without_collisions(texts, width):
    tokenized = [re.findall(r"[^ \n\t]+", text or "") for text in texts]
    expected = [
        tuple(words[i : i + width])
        for words in tokenized
        for i in range(len(words) - width + 1)
    ]
    _, hashes = Words(pa.array(texts, pa.string())).shingles(width)
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_slice_bounds_cover_all_rows_and_split_after_oversized_row():
    assert list(slice_bounds(pa.array([4, None, 5, 101, 1, 1]), 10)) == [
        slice(0, 4),
        slice(4, 6),
    ]
    assert list(slice_bounds(pa.array([], pa.int32()))) == []


def test_bloom_filter_has_no_false_negatives_even_when_undersized(spark):
    keys_df = spark.range(3000).select(F.xxhash64("id"))
    known_keys = keys_df.toArrow().column(0).to_numpy()
    random_keys = np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)
    default_filter = build_bloom_filter(keys_df)
    undersized_filter = build_bloom_filter(keys_df, max_bits=1024)
    assert len(default_filter(known_keys)) == len(undersized_filter(known_keys)) == 3000
    assert len(default_filter(random_keys)) < 200


def test_running_totals_accumulate_across_blocks(spark):
    totals = (
        spark.range(1)
        .select(running_totals(F.sequence(F.lit(1), F.lit(1300))))
        .first()[0]
    )
    assert totals == list(accumulate(range(1, 1301)))


def test_store_restores_spark_conf(spark):
    original_conf = [spark.conf.get(key) for key in STEP_SETTINGS]
    assert (
        store(spark.range(10).groupBy(F.expr("id % 2").alias("parity")).count()).count()
        == 2
    )
    assert [spark.conf.get(key) for key in STEP_SETTINGS] == original_conf
