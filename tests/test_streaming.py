"""Tests that streams converge to the batch result regardless of arrival order, batch size or failures."""

import random
from datetime import timedelta

import pytest

from calibrant.sources.export import Export
from calibrant.sources.schemas import FILES, LEDGER, ORDERS, STATE_CHANGES, TEXTS
from calibrant.statements import statement
from calibrant.streaming import documents, queries, records
from tests.awkward import generate_edge_case_tables
from tests.building import LOAD_1, LOAD_3, write_export_file, pdf
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    ("stream", "name"),
    [
        (records.stream_current_orders, ORDERS),
        (records.stream_duty_segregation, STATE_CHANGES),
        (records.stream_daily_state_counts, STATE_CHANGES),
    ],
)
def test_stream_handles_out_of_order_loads_across_micro_batches(
    spark, tmp_path, warehouse, stream, name
):
    rows = generate_edge_case_tables(seed=2)[name]
    export_dir = tmp_path / "export"
    for ingested_at in sorted({row[-1] for row in rows}, reverse=True):
        write_export_file(
            export_dir, name, [row for row in rows if row[-1] == ingested_at]
        )
    table = stream(
        Export(spark, str(export_dir)).stream(name, maxBytesPerTrigger=1), warehouse
    )
    assert len(table.writes()) > 2
    assert_matches_sql(table.read(), statement(stream.__name__), str(export_dir))


def test_late_arriving_response_processed_within_deadline_clears_overdue_document(
    spark, tmp_path
):
    def add_response_and_get_overdue(filename: str, delay_hours: int) -> list:
        write_export_file(
            tmp_path,
            LEDGER,
            [
                {
                    "pdf_filename": filename,
                    "_processed_at": LOAD_1 + timedelta(hours=delay_hours),
                }
            ],
        )
        return queries.stream_overdue_extractions(
            spark, str(tmp_path), str(tmp_path / "warehouse")
        ).collect()

    write_export_file(tmp_path, TEXTS, [("a.pdf", LOAD_1, None)])
    assert add_response_and_get_overdue("b.pdf", 48) == []
    assert add_response_and_get_overdue("c.pdf", 9000) == [("a.pdf", LOAD_1, LOAD_3)]
    assert add_response_and_get_overdue("a.pdf", 48) == []
