"""Tests for the data models, using small inputs and hand-computed expected results."""

from datetime import date, datetime

from pyspark.sql import functions as F

from calibrant.plans.compliance.findings import audit_findings
from calibrant.plans.models.audit import RULES, select_audit_columns
from calibrant.plans.models.catalog import Lab
from calibrant.plans.models.records import stg_order_state_changes, stg_orders
from calibrant.sources.schemas import ORDERS, STATE_CHANGES
from tests.building import LOAD_2, make_df, make_reply, sources
from tests.comparing import assert_same_rows

MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4, 12)
LIMITS = [
    (1, "temperature", 18.0, 27.0, "v00"),
    (2, "humidity", 20.0, 50.0, "v00"),
    (1, "temperature", 30, 31, "v01"),
]
FLOOR = (date(2025, 1, 1), date(2025, 3, 3), 0.2, 2.8)


def events(*rows: tuple) -> list[dict]:
    return [
        dict(zip(["id", "id_orden", "id_estado", "id_usuario", "created_at"], row))
        for row in rows
    ]


def make_certificate(name: str, **overrides: object) -> dict:
    fields = {"id": "1234/25", "serial_number": "ab-1 ", "calibration_date": "3/3/2025"}
    readings = {
        "raw_temperature": 27,
        "raw_temp_u": "0,2",
        "raw_humidity": 20,
        "raw_hum_u": 3,
    }
    return {
        "pdf_filename": name,
        "llm_raw_response": make_reply(**{**fields, **readings, **overrides}),
    }


def make_small_lab(*certificates: dict, **tables: list) -> Lab:
    default_tables = {
        "ordenes": [
            {
                "id": 1234,
                "id_instrumento_cliente": 1,
                "remito_in": 5,
                "fecha_calibracion": MONDAY,
            }
        ],
        "cambios_estados_ordenes": events(
            (1, 1234, 3, 7, MONDAY), (2, 1234, 8, 9, TUESDAY)
        ),
        "instrumentos_clientes": [
            {"id": 1, "id_cliente": 7, "id_modelo": 2, "nro_serie": "AB-1"}
        ],
        "modelos": [{"id": 2, "id_marca": 3, "nombre": "M"}],
        "marcas": [{"id": 3, "nombre": "B"}],
        "ambiental_limits": LIMITS,
        "ambiental_u": [FLOOR],
    }
    return Lab(sources(**{**default_tables, **tables}, extraction_ledger=certificates))


def test_staging_keeps_entire_latest_row_and_retains_deleted_ids():
    latest_row = {"id": 1, "_ingested_at": LOAD_2}
    log_df = make_df(
        ORDERS,
        [
            latest_row,
            {"id": 1, "remito_in": 5, "prioridad": 1},
            latest_row,
            {"id": 2, "prioridad": 2},
        ],
    )
    current_df = stg_orders(log_df).select(
        "order_id", "entry_note_id", "priority_level"
    )
    assert_same_rows(
        current_df.collect(), [("1", None, "Normal"), ("2", None, "Urgent")]
    )


def test_staging_accepts_business_timestamps_as_strings():
    typed_logs = {
        stg_orders: make_df(
            ORDERS,
            [{"id": 1, "fecha_aprobado": TUESDAY, "fechapactada": date(2025, 3, 9)}],
        ),
        stg_order_state_changes: make_df(STATE_CHANGES, events((1, 1, 1, 1, TUESDAY))),
    }
    for model, log_df in typed_logs.items():
        time_columns = [
            name
            for name, dtype in log_df.dtypes[:-1]
            if dtype in ("timestamp_ntz", "date")
        ]
        result_df = model(
            log_df.withColumns(
                {name: F.col(name).cast("string") for name in time_columns}
            )
        )
        assert (result_df.dtypes, result_df.collect()) == (
            model(log_df).dtypes,
            model(log_df).collect(),
        )


def test_each_milestone_applies_its_own_event_selection_rule():
    log = events(
        *[(1, 5, 1, 9, MONDAY), (2, 5, 1, 10, TUESDAY)],
        *[(3, 5, 3, None, MONDAY), (4, 5, 3, 7, TUESDAY)],
        *[(9, 5, 4, 1, TUESDAY), (10, 5, 4, 2, TUESDAY)],
        *[(11, 5, 8, 3, None), (12, 5, 8, 4, MONDAY)],
        *[(13, 6, 7, 1, MONDAY), (14, None, 6, 1, MONDAY)],
    )
    orders_by_id = {
        row.order_id: row
        for row in Lab(sources(cambios_estados_ordenes=log))[
            "int_orders_pivoted"
        ].collect()
    }
    order = orders_by_id["5"]
    assert (order.ts_entered, order.user_entered) == (MONDAY, "10")
    assert (order.ts_calibrated, order.user_calibrated) == (MONDAY, None)
    assert (order.ts_emitted, order.user_emitted) == (TUESDAY, "2")
    assert (order.ts_approved, order.user_approved) == (MONDAY, "3")
    assert (order.days_entered, order.days_to_emit, order.days_to_approve) == (
        None,
        1.5,
        -1.5,
    )
    assert set(orders_by_id["6"][1:]) == {None}
    assert orders_by_id[None].ts_canceled == MONDAY


def test_valid_certificate_passes_all_rules():
    lab = make_small_lab(make_certificate("a.pdf"))
    assert lab["fct_audit"].collect() == [
        ("1234", "a.pdf", "B", "M", True, False, True, True, True, True, True, True)
    ]
    assert audit_findings(lab["fct_audit"]).collect() == []


def test_each_invalid_field_fails_only_its_own_rule():
    violations = {
        "is_date_synchronized": {"calibration_date": "2/3/2025"},
        "is_serial_synchronized": {"serial_number": "AB1"},
        "is_temp_within_limits": {"raw_temperature": 27.1},
        "is_humidity_within_limits": {"raw_humidity": None},
        "is_temp_uncertainty_valid": {"raw_temp_u": 0.19},
        "is_hum_uncertainty_valid": {"raw_hum_u": None},
    }
    lab = make_small_lab(
        *(make_certificate(rule, **overrides) for rule, overrides in violations.items())
    )
    assert_same_rows(
        audit_findings(lab["fct_audit"]).collect(),
        [(rule, rule, "1234", "fail") for rule in violations],
    )


def test_unmatched_certificate_outside_all_periods_is_retained_with_unknown_outcomes():
    lab = make_small_lab(
        make_certificate("a.pdf", id="01234/25", calibration_date="4/3/2025"),
        ambiental_limits=[],
    )
    assert lab["fct_audit"].select(*RULES).collect() == [
        (None, False, False, False, False, False, None, None)
    ]


def test_state_changes_are_audited_without_order_record():
    lab = make_small_lab(
        make_certificate("a.pdf"),
        ordenes=[],
        cambios_estados_ordenes=events((1, 1234, 3, 7, MONDAY), (2, 1234, 8, 7, None)),
    )
    assert lab["fct_audit"].first().is_duty_segregation_compliant is False


def test_lab_owned_instruments_are_excluded_from_lookup():
    lab_instruments = [
        {"id": 1, "id_cliente": 124, "id_modelo": 2, "nro_serie": "AB-1"}
    ]
    row = make_small_lab(
        make_certificate("a.pdf"), instrumentos_clientes=lab_instruments
    )["fct_audit"].first()
    assert (row.instrument_brand, row.is_serial_synchronized) == (None, False)


def test_overlapping_periods_fan_out_audit_rows_but_not_findings():
    lab = make_small_lab(
        make_certificate("a.pdf"),
        ambiental_u=[FLOOR, (date(2025, 3, 3), date(2026, 1, 1), 0.5, None)],
    )
    assert lab["fct_audit"].count() == 2
    assert_same_rows(
        audit_findings(lab["fct_audit"]).select("rule_name", "outcome").collect(),
        [
            ("is_temp_uncertainty_valid", "fail"),
            ("is_hum_uncertainty_valid", "unknown"),
        ],
    )


def test_every_label_row_is_scored():
    labels = [("a.pdf", 1, "AB-1", 27.05, None)] * 2 + [
        ("rejected.pdf", 1, "AB-1", 27.0, 20.0),
        (None,) * 5,
    ]
    lab = make_small_lab(
        make_certificate("a.pdf"),
        make_certificate("rejected.pdf", id="x"),
        golden_dataset=labels,
    )
    flags_df = lab["fct_ai_accuracy"].select(
        "is_serial_match", "is_temperature_match", "is_humidity_match"
    )
    assert_same_rows(
        flags_df.collect(), [(True, True, False)] * 2 + [(False, False, False)] * 2
    )


def test_audit_from_milestone_table_matches_audit_from_log(spark, awkward_dir):
    lab = Lab.open(spark, awkward_dir)
    assert_same_rows(
        lab["fct_audit"].collect(), select_audit_columns(lab.audit_evidence()).collect()
    )
