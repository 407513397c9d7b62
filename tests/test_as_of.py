"""Tests for the point-in-time audit, using logs where any record can change between loads."""

import random
from datetime import datetime

from calibrant.plans.compliance import queries
from calibrant.sources.schemas import (
    INSTRUMENTS,
    LEDGER,
    ORDERS,
    SCHEMAS,
    STATE_CHANGES,
)
from calibrant.statements import statement
from tests.building import LOAD_1, LOAD_2, LOAD_3, write_export_file, make_reply
from tests.comparing import assert_matches_sql

LOADS = (LOAD_1, LOAD_2, LOAD_2.replace(hour=9), LOAD_3, datetime(2026, 5, 20))


def export(folder, **tables: list) -> str:
    for name in SCHEMAS:
        write_export_file(folder, name, tables.get(name, []))
    return str(folder)


def certificate(order: int) -> dict:
    # The LLM response is synthetic test data.
    response = make_reply(
        certificate_id=f"{order}/25", serial_number="AB-1", calibration_date="1/5/2026"
    )
    return {
        "pdf_filename": f"{order}.pdf",
        "is_truncated": False,
        "llm_raw_response": response,
    }


def test_approval_ends_when_state_or_order_changes_even_with_null_id(spark, tmp_path):
    edits = [
        (1001, 4),
        (1001, 8),
        (1001, 4),
        (1001, 8),
        (1001, None),
        (1001, 8),
        (None, 8),
    ]
    days = [datetime(2026, 5, day + 1) for day in range(len(edits))]
    events = [(1, 1001, 3, 7, LOAD_1, None, 0, 0, LOAD_1)]
    events += [
        (None, order_id, state, 7, LOAD_1, "", 0, 0, day)
        for day, (order_id, state) in zip(days, edits)
    ]
    orders = [{"id": None, "_ingested_at": day} for day in days]
    folder = export(
        tmp_path,
        **{STATE_CHANGES: events * 2, ORDERS: orders, LEDGER: [certificate(1001)]},
    )
    totals = sorted(
        queries.audit_as_of(spark, folder)
        .filter("rule_name = 'is_duty_segregation_compliant'")
        .collect()
    )
    assert [(row.failed, row.undecided) for row in totals] == [(0, 1), (1, 0)] * 3 + [
        (0, 1)
    ]


def test_totals_match_sql_with_updates_gaps_nulls_and_duplicates(spark, tmp_path):
    choice = random.Random(0).choice
    order_ids = range(1001, 1031)

    def generate_log(ids: range, **column_values: list) -> list[dict]:
        rows = [
            {
                "id": row_id,
                "_ingested_at": load_ts,
                **{
                    name: choice([*values, None])
                    for name, values in column_values.items()
                },
            }
            for row_id in ids
            for load_ts in LOADS
        ]
        return [row for row in rows for _ in range(choice([0, 1, 2]))]

    tables = {
        LEDGER: map(certificate, order_ids),
        STATE_CHANGES: generate_log(
            range(300),
            id_orden=order_ids,
            id_estado=[3, 4, 8],
            id_usuario=[7, 8],
            created_at=LOADS,
        ),
        ORDERS: generate_log(
            order_ids[2:],
            id_instrumento_cliente=range(6),
            remito_in=[1],
            fecha_calibracion=LOADS[:2],
        ),
        INSTRUMENTS: generate_log(
            range(5), id_cliente=[7, 8, 124], nro_serie=["AB-1", " ab-1", ""]
        ),
    }
    folder = export(tmp_path, **tables)
    assert_matches_sql(
        queries.audit_as_of(spark, folder), statement("audit_as_of"), folder
    )
