import base64
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from calibrant.llm.corpus import tokenizer_file
from calibrant.llm.token_counters import SPLIT_PATTERN, token_count, tokenizer_version
from calibrant.llm.token_rollup import TokenRollup, build_token_count_upserts, deleted
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose

RANKS, PIECES, JSON = map(
    tokenizer_file,
    ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json"),
)


def make_reference_encoder(path):
    if path == PIECES:
        return SentencePieceProcessor(model_file=path).encode
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def expected_token_rollup(docs_df, path):
    encode = make_reference_encoder(path)
    totals = defaultdict(lambda: np.zeros(3, int))
    for row in docs_df.collect():
        totals[row.source, row.lang] += (
            1,
            len(encode(row.text or "")),
            len((row.text or "").encode()),
        )
    return [
        (*group_key, tokenizer_version(path), *counts.tolist())
        for group_key, counts in totals.items()
    ]


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "totals [1]"))


def test_totals_reflect_inserts_updates_and_deletes(spark, rollup):
    initial_rows = [
        (1, generate_prose(1), "en", "books", 0),
        (2, generate_prose(2), "de", "news", 0),
        (3, generate_prose(3), "fr", "news", 0),
    ]
    initial_df = documents(spark, initial_rows + make_edge_case_rows(), clashing=True)
    assert rollup.totals().collect() == []
    assert rollup.commit(
        "2027-01-01/a",
        build_token_count_upserts(initial_df, RANKS).union(
            build_token_count_upserts(initial_df, PIECES)
        ),
    )
    assert_same_rows(
        rollup.totals().collect(),
        expected_token_rollup(initial_df, RANKS)
        + expected_token_rollup(initial_df, PIECES),
    )

    upsert_rows = [
        (1, generate_prose(11, 30), "en", "books", 0),
        (2, generate_prose(2), "en", None, 0),
        (4, generate_prose(4)),
        (9007, "once"),
    ]
    deletes_df = documents(
        spark, [(3, None), (3, None), (4, None), (77, None), (None, None)]
    )
    assert rollup.commit(
        "second",
        build_token_count_upserts(documents(spark, upsert_rows), RANKS).union(
            deleted(deletes_df, RANKS)
        ),
    )
    current_df = documents(
        spark,
        upsert_rows
        + [row for row in make_edge_case_rows() if row[0] not in (None, 9007)],
    )
    expected = expected_token_rollup(current_df, RANKS) + expected_token_rollup(
        initial_df, PIECES
    )
    assert_same_rows(rollup.totals().collect(), expected)

    reopened = TokenRollup(spark, rollup.folder)
    assert not reopened.commit(
        "2027-01-01/a", build_token_count_upserts(initial_df, RANKS)
    )
    assert reopened.commit(
        "empty", build_token_count_upserts(documents(spark, []), RANKS)
    )
    assert list(reopened.batches()) == ["2027-01-01/a", "second", "empty"]
    assert_same_rows(reopened.totals().collect(), expected)


def test_retry_after_partial_commit_does_not_double_count_deltas(
    spark, rollup, monkeypatch
):
    docs_df = documents(spark, [(1, generate_prose(1)), (2, generate_prose(2))])
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(TokenRollup, "totals", lambda self: 1 / 0)
        rollup.commit("only", build_token_count_upserts(docs_df, PIECES))
    assert rollup.batches() == {}
    assert rollup.commit("only", build_token_count_upserts(docs_df, PIECES))
    assert_same_rows(rollup.totals().collect(), expected_token_rollup(docs_df, PIECES))


def test_token_count_matches_across_vocabulary_formats_and_handles_long_runs(spark):
    texts = [
        (1, "Hello <|endoftext|> wörld,\n\n  it's 2027"),
        (2, generate_prose(2, 40_000)),
    ]
    count_columns = [token_count(spark, F.col("text"), path) for path in (RANKS, JSON)]
    tokenizer = Tokenizer.from_file(JSON)
    tokenizer.encode_special_tokens = True
    assert documents(spark, texts).select(count_columns).collect() == [
        (len(tokenizer.encode(text)),) * 2 for _, text in texts
    ]
    assert (
        documents(spark, [(3, " " * 1_200_000)]).select(count_columns[0]).first()[0]
        == 1_200_000
    )


def test_token_count_of_long_unspaced_text_matches_unchunked_encoding(spark):
    texts = [
        "information\n" * 30_000,
        "it's,\x1c\x1c漢字\t\n\n12" * 20_000,
        "information" * 20_000 + " end",
    ]
    counts_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", token_count(spark, F.col("text"), RANKS)
    )
    tokenizer = Tokenizer.from_file(JSON)
    assert_same_rows(
        counts_df.collect(),
        [(doc_id, len(tokenizer.encode(text))) for doc_id, text in enumerate(texts)],
    )
