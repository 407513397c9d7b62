"""Chunked extraction for documents that are too long for a single prompt."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.functions.replies import (
    build_prompt,
    coalesce_json_fields,
    json_to_string_map,
    parse_response_json,
)
from calibrant.functions.text import split_at_lines
from calibrant.operators.inference import complete
from calibrant.plans.documents.prompts import Extractor
from calibrant.plans.models.certificates import ID_KEYS


def extract_chunk_replies(documents: DataFrame, extractor: Extractor) -> DataFrame:
    """Split documents into numbered chunks and return one reply per chunk. Evaluating the result calls the model."""
    chunks = F.posexplode_outer(
        split_at_lines(F.col("raw_text"), extractor.max_chars)
    ).alias("part_no", "part")
    prompts = documents.select(
        "pdf_filename", F.col("file_date").alias("file_timestamp"), chunks
    )
    prompts = prompts.withColumn(
        "prompt", build_prompt(F.col("part"), extractor.fields)
    ).drop("part")
    return complete(prompts, extractor.model, extractor.client, extractor.tasks)


def merge_chunk_replies(replies: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Merge chunk replies into one per document, taking each key's first non-empty value in chunk order."""
    values = {
        key: coalesce_json_fields(F.col("texts"), ID_KEYS if key in ID_KEYS else [key])
        for key in keys
    }
    first_values = (
        F.min_by(value, F.when(value != "", F.col("part_no"))).alias(key)
        for key, value in values.items()
    )
    merged = F.when(
        F.count("texts") > 0,
        F.to_json(F.struct(*first_values), {"ignoreNullFields": "false"}),
    )
    return (
        replies.withColumn(
            "texts", json_to_string_map(parse_response_json(F.col("llm_raw_response")))
        )
        .groupBy("pdf_filename", "file_timestamp")
        .agg(F.lit(False).alias("is_truncated"), merged.alias("llm_raw_response"))
    )
