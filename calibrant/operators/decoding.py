"""Extract text from binary documents with a user-supplied decoder."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from calibrant.operators.spreading import repartition_small_input

Decoder = Callable[[bytes], Iterable[str | None]]
"""Takes a file's bytes and returns the text of each page. Raises if the file cannot be read."""

DECODE_ERROR_PREFIX = "ERROR_PDF: "


def _decode(decoder: Decoder, content: bytes) -> tuple[int | None, bytes]:
    try:
        pages = list(decoder(content))
        page_count, text = len(pages), "".join(page + "\n" for page in pages if page)
    except Exception as error:
        page_count, text = None, f"{DECODE_ERROR_PREFIX}{error}"
    # Corrupt font tables produce lone surrogates, which would make Arrow reject the entire batch.
    return page_count, text.encode("utf-8", "replace")


def extract_text(files: DataFrame, decoder: Decoder) -> DataFrame:
    """Decode files on the executors, replacing ``file_bytes`` with ``page_count`` and ``raw_text``.

    The text concatenates all non-empty pages, each followed by a newline. Decoder errors do not fail
    the job: the row gets ``ERROR_PDF: <message>`` as its text and a null page count.
    """
    new_fields = [
        StructField("page_count", IntegerType()),
        StructField("raw_text", StringType()),
    ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [
                _decode(decoder, content.as_py()) for content in batch["file_bytes"]
            ]
            yield (
                batch.drop_columns("file_bytes")
                .append_column(
                    "page_count",
                    pa.array([page_count for page_count, _ in decoded], pa.int32()),
                )
                .append_column(
                    "raw_text", pa.array([text for _, text in decoded], pa.string())
                )
            )

    return repartition_small_input(files).mapInArrow(
        decode_batches, StructType([*files.drop("file_bytes").schema, *new_fields])
    )
