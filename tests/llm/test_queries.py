import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from calibrant import storage
from calibrant.llm import queries
from calibrant.llm.corpus import read_table, tokenizer_file
from calibrant.statements import statement
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose

QUERIES = (
    queries.benchmark_contamination,
    queries.deduplicated_lines,
    queries.document_licenses,
    queries.near_duplicate_groups,
    queries.piece_ids,
    queries.quality_verdicts,
    queries.secret_spans,
    queries.shard_assignment,
    queries.toxicity_scores,
    corpus_pipeline.run,
)


def write_corpus(spark, corpus_dir, rows, benchmark_items=()):
    documents(spark, rows, clashing=True).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(
        list(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("no_documents"), [])


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), statement(query.__name__), sample_dir)


def test_toxicity_f1_score_on_held_out_labels(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) > 0.75


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = generate_prose(50, 10)
    question = generate_prose(51, 20)
    clean_rows = [(doc_id, generate_prose(doc_id)) for doc_id in range(10, 40)]
    rows = [
        (1, f"{generate_prose(1)}\n{footer}"),
        (2, f"{generate_prose(2)}\n{footer}"),
        (3, generate_prose(3).replace(" ", "### ")),
        (4, generate_prose(1).replace("\n", " ")),
        (5, f"{generate_prose(5)} {question}"),
        (6, generate_prose(2)),
    ]
    result_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, rows + clean_rows + make_edge_case_rows(), [(1, question)]
        ),
    )

    valid_edge_cases = {
        row[:2] for row in make_edge_case_rows() if len((row[1] or "").split()) >= 50
    }
    encode = SentencePieceProcessor(
        model_file=tokenizer_file(queries.PIECE_MODEL)
    ).encode
    expected = [
        (doc_id, encode(text))
        for doc_id, text in [
            rows[0],
            (2, generate_prose(2)),
            *clean_rows,
            *valid_edge_cases,
        ]
    ]
    assert_same_rows(result_df.select("doc_id", "ids").collect(), expected)


def test_pipeline_deletes_stage_output_after_next_stage_is_written(
    spark, monkeypatch, tmp_path
):
    shared_dir = tmp_path / "shared"
    output_counts = []

    def passthrough_stage(session, docs_df, corpus_dir):
        output_counts.append(len(list(shared_dir.rglob("_SUCCESS"))))
        return docs_df

    monkeypatch.setattr(storage, "shared_folder", lambda session: str(shared_dir))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, passthrough_stage) for name in "abcd"]
    )
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [(1, generate_prose(1))])
    )
    assert output_counts == [0, 1, 1, 1]
    assert_same_rows(
        result_df.select("doc_id", "text").collect(), [(1, generate_prose(1))]
    )
    assert read_table(spark, str(tmp_path), "documents").count() == 1
