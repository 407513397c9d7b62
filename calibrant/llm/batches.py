"""Run NumPy code over texts in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from calibrant.llm.words import counts_to_offsets

# Intermediate arrays are about 20x the size of the input text and are fastest when they fit in the CPU cache.
MAX_SLICE_BYTES = 2**19

Columns = Mapping[str, np.ndarray | pa.Array | list]


def slice_bounds(sizes: pa.Array, limit: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row of each, is at most ``limit``."""
    slice_ids = counts_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with ``schema``. Unsigned hashes become signed, and missing columns are null-filled."""
    num_rows = len(next(iter(columns.values())))

    def to_typed_array(field: pa.Field) -> pa.Array:
        values = (
            columns[field.name]
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(to_signed(values), field.type)
        )

    return pa.record_batch([to_typed_array(field) for field in schema], schema)


def to_signed(values: np.ndarray | list) -> np.ndarray | list:
    return (
        values.view(np.int64) if getattr(values, "dtype", None) == np.uint64 else values
    )


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and the number of elements in each row."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), to_signed(values)
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of ``values`` and the byte size of each row."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to batches of ``df``, sliced by the byte size of ``text``, and return the rows it yields."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in slice_bounds(pc.binary_length(batch["text"])):
                yield from (
                    to_batch(columns, schema) for columns in func(batch[bounds])
                )

    return df.mapInArrow(process_batches, ddl)
