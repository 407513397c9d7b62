"""Tests for daily warehouse builds: merged loads, persisted settings, views, rejected operations and trials."""

import re
from datetime import date, datetime
from pathlib import Path
from urllib.error import HTTPError

import pytest
from calibrant.cli import main
from calibrant.jobs import queries, trials
from calibrant.plans.models.catalog import MODELS, VIEW
from calibrant.sources.schemas import (
    FILES,
    FLOORS,
    LABELS,
    LEDGER,
    LIMITS,
    SCHEMAS,
    TEXTS,
)
from calibrant.sources.warehouse import ANALYTICS, SEEDS, Warehouse
from calibrant.storage import exists, materialize, temporary_steps
from tests.building import (
    LOAD_1,
    make_certificate_text,
    make_df,
    make_operational_tables,
    pdf,
)

LOAD_4 = datetime(2026, 5, 4)
VIEWS = [name for name, model in MODELS.items() if model.stored_as == VIEW]


def make_database(*ids: int, approver: int = 8) -> dict:
    """Build operational tables with an order, instrument, model, brand, calibration and approval for each ID."""
    return make_operational_tables(
        ordenes=[{"id": n, "id_instrumento_cliente": n, "remito_in": 1} for n in ids],
        cambios_estados_ordenes=[
            row
            for n in ids
            for row in ((n, n, 3, 7, LOAD_1), (-n, n, 8, approver, LOAD_1))
        ],
        instrumentos_clientes=[
            {"id": n, "id_cliente": 7, "id_modelo": n, "nro_serie": "AB-1"} for n in ids
        ],
        modelos=[{"id": n, "id_marca": n} for n in ids],
        marcas=[{"id": n, "nombre": f"brand of {approver}"} for n in ids],
    )


def run_cli_command(warehouse: Warehouse, command: str, *args: str) -> None:
    assert main([command, "--warehouse", warehouse.root, *args], warehouse.spark) == 0


@pytest.fixture
def lab(warehouse) -> Warehouse:
    """Return a warehouse with seed tables and two certificate texts at 40% humidity, valid only under v00 limits."""
    limits = [(1, "temperature", 18.0, 27.0, "v00"), (2, "humidity", 20.0, 50.0, "v00")]
    limits += [
        (3, "temperature", 18.0, 27.0, "v01"),
        (4, "humidity", 45.0, 60.0, "v01"),
    ]
    seeds = {
        LIMITS: limits,
        FLOORS: [(date(2025, 1, 1), date(2025, 12, 31), 0.2, 2.8)],
        LABELS: [
            ("1001.pdf", 1001, "ab-1", 21.5, 40.0),
            ("no text.pdf", 1, "x", 1.0, 1.0),
        ],
    }
    for name, rows in seeds.items():
        warehouse.replace_table(SEEDS, name, make_df(name, rows))
    warehouse.texts.append(
        make_df(
            TEXTS,
            [
                (f"{n}.pdf", LOAD_1, make_certificate_text(f"{n}/25"))
                for n in (1001, 10002)
            ],
        )
    )
    return warehouse


def test_deleted_key_can_be_reinserted(warehouse):
    table = warehouse.table(ANALYTICS, "pairs", ["k"], "k int, v string")
    table.append(make_df("k int, v string", [(1, "old"), (2, "other")]))
    table.upsert(make_df("k int, v string"), removed=make_df("k int", [(1,)]))
    table.append(make_df("k int, v string", [(1, "again")]))
    assert dict(table.read().collect()) == {1: "again", 2: "other"}


def test_temporary_steps_cleans_up_only_its_own_directories(spark):
    existing_df = materialize(spark.range(3))
    with temporary_steps():
        temp_files = materialize(existing_df).inputFiles()
    assert not any(exists(spark, file) for file in temp_files)
    assert existing_df.count() == materialize(existing_df).count() == 3
