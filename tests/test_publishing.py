"""Tests for reading published tables and views from other sessions, applications and tools."""

from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest

from calibrant.cli import main
from calibrant.jobs import build, queries
from calibrant.plans.models.catalog import MODELS, VIEW
from calibrant.sources.names import TableNameConflictError
from calibrant.sources.schemas import (
    BRANDS,
    LEDGER,
    LEDGER_EXTRA_COLUMNS,
    SCHEMAS,
    TEXTS,
)
from calibrant.sources.warehouse import LEDGER_MODEL, catalog_name
from calibrant.statements import statement
from tests.building import LOAD_1, make_certificate_text, write_export_file
from tests.comparing import assert_same_rows, run_sql

NAMES = list(map(catalog_name, build.PUBLISHED))


@pytest.fixture
def export(tmp_path) -> str:
    """Create an export with a duplicated brand and two certificates, the first with an invalid LLM response."""
    rows_by_table = {
        BRANDS: [{"id": 1, "nombre": "Acme"}] * 2,
        TEXTS: [
            (f"{n}.pdf", LOAD_1, make_certificate_text(f"{n}/25"))
            for n in (1001, 10002)
        ],
        LEDGER: [
            {
                "pdf_filename": "1001.pdf",
                "is_truncated": False,
                "llm_raw_response": "no answer",
            }
        ],
    }
    for name in SCHEMAS:
        write_export_file(tmp_path / "export", name, rows_by_table.get(name, []))
    return str(tmp_path / "export")


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_published_objects_match_data_dictionary_in_new_session(spark, request, data):
    data_dir = request.getfixturevalue(data)
    dictionary_df = queries.publish_warehouse(spark, data_dir)
    reader_session = spark.newSession()
    expected = []
    assert len(NAMES) == 20
    for qualified_name in NAMES:
        schema, name = qualified_name.split(".")
        source = LEDGER if name == LEDGER_MODEL else name
        columns, rows = run_sql(
            f"FROM {source}" if source in SCHEMAS else statement(name), data_dir
        )
        assert_same_rows(
            reader_session.table(qualified_name).drop(*LEDGER_EXTRA_COLUMNS).collect(),
            rows,
        )
        kind = "view" if name in MODELS and MODELS[name].stored_as == VIEW else "table"
        for index, column in enumerate(columns):
            expected.append(
                (
                    schema,
                    name,
                    column,
                    kind,
                    len(rows),
                    sum(row[index] is None for row in rows),
                )
            )
    assert_same_rows(dictionary_df.drop("data_type").collect(), expected)
    brand_columns_df = dictionary_df.filter(
        "schema_name = 'raw_data' AND object_name = 'marcas'"
    ).select("column_name", "data_type")
    assert dict(brand_columns_df.collect()) == {
        "id": "bigint",
        "nombre": "string",
        "_ingested_at": "timestamp_ntz",
    }


def read_published_brands(spark) -> list:
    return spark.newSession().table("staging.stg_brands").collect()


def corrupt_parquet_files(*directories: str) -> None:
    for file in (
        file
        for directory in directories
        for file in Path(urlparse(directory).path).rglob("*.parquet")
    ):
        # Overwrite with invalid Parquet content so that any read of the file fails.
        file.write_text("spoiled on purpose")


def test_delivery_log_is_not_read_without_new_loads(spark, export, warehouse):
    queries.publish_warehouse(spark, export, warehouse.root)
    corrupt_parquet_files(f"{warehouse.merged(BRANDS).path}_deliveries")
    build.register_names(warehouse)
    assert read_published_brands(spark) == [("1", "Acme")]
    assert warehouse.current(BRANDS).collect() == [(1, "Acme")]


def test_republishing_and_reregistering_names_preserve_rows(
    spark, awkward_dir, warehouse
):
    dictionary_rows = queries.publish_warehouse(
        spark, awkward_dir, warehouse.root
    ).collect()
    assert (
        main(["publish", "--warehouse", warehouse.root, "--export", awkward_dir], spark)
        == 0
    )
    assert_same_rows(
        warehouse.read_table("analytics", "data_dictionary").collect(), dictionary_rows
    )

    files = set(Path(warehouse.root).rglob("*.parquet"))
    for schema in {row.schema_name for row in dictionary_rows}:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")
    assert main(["register-names", "--warehouse", warehouse.root], spark) == 0
    assert set(Path(warehouse.root).rglob("*.parquet")) == files

    for name, kind, row_count in {
        (f"{row.schema_name}.{row.object_name}", row.object_kind, row.row_count)
        for row in dictionary_rows
    }:
        assert spark.table(name).count() == row_count
        if kind == "table":
            location = (
                spark.sql(f"DESCRIBE EXTENDED {name}")
                .filter("col_name = 'Location'")
                .first()
                .data_type
            )
            assert duckdb.sql(
                f"SELECT count(*) FROM '{urlparse(location).path}/**/*.parquet'"
            ).fetchall() == [(row_count,)]


def test_name_conflict_does_not_overwrite_existing_table(spark, warehouse, tmp_path):
    spark.sql(f"CREATE SCHEMA theirs LOCATION '{tmp_path}/theirs'")
    spark.range(3).write.saveAsTable("theirs.numbers")
    warehouse.replace_table("theirs", "numbers", spark.range(1))
    with pytest.raises(TableNameConflictError):
        warehouse.name_table(("theirs", "numbers"))
    assert spark.table("theirs.numbers").count() == 3
