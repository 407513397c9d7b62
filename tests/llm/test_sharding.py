import random
import zlib
from collections import Counter, defaultdict

import pytest

from calibrant.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose


def bytes_by_shard(assignment_rows):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignment_rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_splits_skewed_source_and_large_duplicate_group_but_colocates_small_groups(
    spark,
):
    rng = random.Random(1)
    seeds = [0 if doc_id % 3 == 0 else doc_id // 3 + 1 for doc_id in range(9000)]
    texts = [generate_prose(seed, 5 + seed % 20 if seed else 15) for seed in seeds]
    sources = rng.choices("abcdefgh", [5, 1, 1, 1, 1, 1, 1, 1], k=len(texts))
    rows = [
        (doc_id, text, rng.choice(["en", "de"]), sources[doc_id], len(text))
        for doc_id, text in enumerate(texts)
    ]
    total_bytes = sum(len(text) + 1 for text in texts)

    assignment_rows = assign_shards(
        documents(spark, rows), target_bytes=total_bytes // 5 + 1
    ).collect()
    assert bytes_by_shard(assignment_rows) == dict.fromkeys(
        range(5), pytest.approx(total_bytes / 5, rel=0.01)
    )
    seed_shard_pairs = {(seeds[row.doc_id], row.shard) for row in assignment_rows}
    assert len([seed for seed, _ in seed_shard_pairs if seed]) == len(set(seeds)) - 1


def test_splits_widest_dimension_at_weighted_median(spark):
    rows = [
        (size, "x" * (size - 1), "en", "web", size) for size in (10, 20, 30, 40, 100)
    ]
    assignment_df = assign_shards(documents(spark, rows), shards=2)
    assert dict(assignment_df.select("doc_id", "shard").collect()) == {
        10: 0,
        20: 0,
        30: 0,
        40: 0,
        100: 1,
    }


def test_edge_case_rows_are_assigned_and_written_exactly_once(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    assignment_df = assign_shards(docs_df, shards=3)
    assignment_rows = assignment_df.collect()
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in make_edge_case_rows()]
    assert_same_rows(
        [row[1:4] for row in assignment_rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows],
    )
    assert set(bytes_by_shard(assignment_rows)) <= {0, 1, 2}

    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.drop("shard").collect(), docs_df.drop("shard").collect()
    )
    assert_same_rows(
        written_df.select("doc_id", "shard").collect(),
        [(row.doc_id, row.shard) for row in assignment_rows],
    )
