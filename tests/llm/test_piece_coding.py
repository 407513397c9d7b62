import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from calibrant.llm.corpus import tokenizer_file
from calibrant.llm.lattice import tokenize_words
from calibrant.llm.piece_coding import decode_ids, encode_documents
from calibrant.llm.piece_model import load_piece_model
from calibrant.llm.queries import PIECE_MODEL
from calibrant.storage import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, get_executed_plan, words

PATH = tokenizer_file(PIECE_MODEL)
LONG_RUNS = [
    *["=" * size for size in (255, 256, 257, 5000)],
    "x" + " " * 999 + "y",
    "жи" * 700,
    "theron" * 400,
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model(PATH)


def write_modified_model(output_dir, modify_proto):
    proto = ModelProto.FromString(Path(PATH).read_bytes())
    modify_proto(proto)
    (output_dir / "altered.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "altered.model")


def test_token_ids_match_sentencepiece(spark, model):
    processor = SentencePieceProcessor(model_file=PATH)
    rng = random.Random(5)
    texts = [
        *[" " * count + "x" + " " * count for count in range(40)],
        *["".join(rng.choices("aal= .\n-é0", k=40)) for _ in range(100)],
        *[processor.decode(rng.choices(range(259, 32000), k=30)) for _ in range(200)],
        "<s> <unk> <0x41> 🦤 \U0010ffff def f(x):\r\n\treturn x",
        *LONG_RUNS,
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    result_df = encode_documents(
        documents(spark, rows, clashing=True), model, chunk_bytes=20_000
    )
    expected = [
        (row[0], None if row[1] is None else processor.encode(row[1])) for row in rows
    ]
    assert_same_rows(
        result_df.collect(),
        [(doc_id, len(ids or []), ids, True) for doc_id, ids in expected],
    )


def test_corpus_with_single_long_run_matches_sentencepiece(spark, model):
    run = "=" * 1000
    encoded_df = encode_documents(documents(spark, [(1, run)]), model)
    assert encoded_df.first().ids == SentencePieceProcessor(model_file=PATH).encode(run)


def test_round_trip_is_lossless_and_scans_input_once(spark, model):
    rows = [
        (1, "a▁b ▁"),
        (2, "=" * 5000),
        (3, "жи" * 700),
        (4, " "),
        *make_edge_case_rows(),
    ]
    encoded_df = encode_documents(materialize(documents(spark, rows)), model)
    decoded_df = encoded_df.select("doc_id", decode_ids("ids", model), "round_trip")
    assert_same_rows(decoded_df.collect(), [(*row[:2], True) for row in rows])
    assert get_executed_plan(decoded_df).count("FileScan") == 1


def test_duplicate_rows_do_not_cause_partition_skew(spark, model):
    encoded_df = encode_documents(
        documents(spark, [(None, "Hello")] * 2000), model, chunk_bytes=1000
    )
    partition_sizes = [
        row["count"]
        for row in encoded_df.groupBy(F.spark_partition_id(), "ids").count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 300


def test_decode_handles_special_invalid_and_null_ids(spark, model):
    rows = [
        ([1, 22557, 2],),
        ([22557, None, -1, 32000],),
        ([3 + 0xFF],),
        ([],),
        (None,),
    ]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode_ids("ids", model)
    )
    assert [text for (text,) in decoded_df.collect()] == [
        "Hello",
        "Hello" + " ⁇ " * 3,
        "�",
        "",
        None,
    ]


def test_unigram_model_selects_most_probable_segmentation(spark, tmp_path):
    def convert_to_unigram(proto):
        rng = random.Random(1)
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece in proto.pieces:
            piece.score = -rng.uniform(2, 12)

    path = write_modified_model(tmp_path, convert_to_unigram)
    processor = SentencePieceProcessor(model_file=path)
    sample_words = {*words(1, 300), "né🦤e"}
    tokenized_df = tokenize_words(
        spark.createDataFrame([(f" {word}",) for word in sample_words], "word string"),
        load_piece_model(path),
    )
    assert_same_rows(
        tokenized_df.collect(),
        [(f" {word}", processor.encode(word)) for word in sample_words],
    )

    runs = [*LONG_RUNS, "né🦤e" * 100]
    assert list(
        map(load_piece_model(path).spell_run, (f" {run}" for run in runs))
    ) == processor.encode(runs)


def test_rejects_model_that_normalizes_text(tmp_path):
    path = write_modified_model(
        tmp_path,
        lambda proto: setattr(proto.normalizer_spec, "remove_extra_whitespaces", True),
    )
    with pytest.raises(ValueError, match="normalisation"):
        load_piece_model(path)
