"""Convert raw documents to token ids: filter, deduplicate lines and documents, decontaminate, tokenize.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

``DATA_FOLDER`` must contain ``documents.parquet`` and ``benchmark.parquet``. Set ``TOKENIZER_DIR`` to
the directory containing the SentencePiece model.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from calibrant.llm.corpus import read_table, tokenizer_file
from calibrant.llm.decontamination import decontaminate
from calibrant.llm.jaccard import drop_near_duplicates
from calibrant.llm.line_dedup import remove_repeated_lines
from calibrant.llm.piece_coding import encode_documents
from calibrant.llm.piece_model import load_piece_model
from calibrant.llm.quality import filter_quality
from calibrant.llm.queries import PIECE_MODEL
from calibrant.llm.steps import materialize_result
from calibrant.operators.spreading import repartition_small_input
from calibrant.session import get_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_quality(repartition_small_input(docs))


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line's first occurrence and drop documents left with no lines. Duplicate rows are kept once."""
    return remove_repeated_lines(repartition_small_input(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(repartition_small_input(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontaminate(
        repartition_small_input(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with a round-trip check. Null text yields null ids."""
    return encode_documents(
        repartition_small_input(docs), load_piece_model(tokenizer_file(PIECE_MODEL))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", keep_first_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output stays in shared storage only until the next is written."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_folder).write.parquet(arguments.output_folder)
