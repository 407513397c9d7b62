"""Test data builders. All people, instruments, certificates and replies in the tests are synthetic."""

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from calibrant.sources.schemas import LOG_SCHEMAS, SCHEMAS
from calibrant.sources.tables import Table

LOAD_1, LOAD_2, LOAD_3 = (datetime(2026, 5, day) for day in (1, 2, 3))
# Default values for non-nullable columns that a test does not set.
DEFAULTS = {
    "_ingested_at": LOAD_1,
    "_processed_at": LOAD_1,
    "file_timestamp": LOAD_1,
    "file_date": LOAD_1,
    "modified_at": LOAD_1,
    "size_bytes": 1,
}


def _to_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            {**DEFAULTS, **row}
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[Mapping | Sequence] = ()) -> DataFrame:
    """Create a DataFrame from a DDL schema or source table name. Missing columns without a default are null."""
    schema = SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def sources(**tables: Iterable[Mapping | Sequence]) -> dict[str, DataFrame]:
    """Create a DataFrame for every source table. Unspecified tables are empty."""
    return {name: make_df(name, tables.get(name, ())) for name in SCHEMAS}


def make_operational_tables(
    **tables: Iterable[Mapping | Sequence],
) -> dict[str, DataFrame]:
    """Create the five operational database tables, without the ingestion timestamp."""
    return {
        name: make_df(name, tables.get(name, ())).drop("_ingested_at")
        for name in LOG_SCHEMAS
    }


def write_export_file(
    export_dir: Path, name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append a Parquet part file to an exported table."""
    table_dir = export_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[name], rows),
        table_dir / f"part-{len(os.listdir(table_dir))}.parquet",
    )


def evaluate(column_fn, types: str, cases: Sequence[tuple]) -> list:
    """Evaluate a column function on each argument tuple. ``types`` lists their SQL types, comma-separated."""
    schema = ", ".join(
        f"c{index} {data_type}" for index, data_type in enumerate(types.split(","))
    )
    input_df = make_df(schema, cases)
    return [
        row[0]
        for row in input_df.select(column_fn(*map(F.col, input_df.columns))).collect()
    ]


def make_reply(**fields: object) -> str:
    return json.dumps(fields)


def make_certificate_text(
    certificate_id: str = "1234/25",
    serial: str = "AB-1",
    calibration_date: str = "5/3/2025",
) -> str:
    ambient_conditions = "Temperatura (°C): 21,5 ± 0,3\nHumedad (%): 40 ± 3\n"
    return f"Certificado: {certificate_id}\nSerie: {serial}\nCalibrado el: {calibration_date}\n{ambient_conditions}"


def pdf(*pages: str) -> bytes:
    """Build a minimal uncompressed PDF from the given page texts."""
    lines = ["%PDF-1.4"]
    for page in pages:
        escaped = page.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        lines += ["BT", *(f"({line}) Tj" for line in escaped.splitlines()), "ET"]
    return "\n".join([*lines, "%%EOF"]).encode("latin-1")


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily set Spark configuration values, unsetting them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def fail_task_when(condition: Column) -> Column:
    """Return a predicate that fails the task on rows matching ``condition`` and is true otherwise."""
    return F.when(condition, F.raise_error("stopped on purpose")).isNull()


def crash_after_writes(monkeypatch, max_writes: int) -> None:
    """Simulate a job failure immediately after ``max_writes`` table writes."""
    original_write = Table._write
    write_counter = count(1)

    def failing_write(*args, **kwargs):
        result = original_write(*args, **kwargs)
        if next(write_counter) >= max_writes:
            raise RuntimeError("stopped on purpose")
        return result

    monkeypatch.setattr(Table, "_write", failing_write)
