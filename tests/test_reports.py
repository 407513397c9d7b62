"""Tests for reports against hand-computed results on small inputs, covering ties, nulls and boundaries."""

from datetime import date, datetime

import pytest

from calibrant.cli import REPORTS
from calibrant.sources.schemas import SCHEMAS
from tests.building import (
    LOAD_1,
    LOAD_2,
    LOAD_3,
    make_certificate_text,
    write_export_file,
    pdf,
    make_reply,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def export(spark, tmp_path):
    """Provide a factory that writes source tables and returns a helper for asserting report output."""

    def write_tables(**tables):
        for name in SCHEMAS:
            write_export_file(tmp_path, name, tables.get(name, []))

        def assert_report(report, expected_rows, columns="*", where="true"):
            assert_same_rows(
                REPORTS[report](spark, str(tmp_path))
                .filter(where)
                .select(*columns.split())
                .collect(),
                expected_rows,
            )

        return assert_report

    return write_tables


def make_certificate_reply(number, serial=None, day=None, heat=None, damp=None):
    calibration_date = day and f"{day}/3/2025"
    return make_reply(
        id=f"{number}/25",
        serial_number=serial,
        calibration_date=calibration_date,
        raw_temperature=heat,
        raw_humidity=damp,
    )


def read(
    filename,
    *response_args,
    filed=LOAD_1,
    cut=False,
    processed=LOAD_1,
    **response_kwargs,
):
    """Build an extraction ledger row. `day` is a day in March 2025, and `cut` sets `is_truncated`."""
    return (
        filename,
        filed,
        cut,
        make_certificate_reply(*response_args, **response_kwargs),
        processed,
    )


def march(day, hour=0):
    return datetime(2025, 3, day, hour)


def make_order(number, instrument_id=None, day=None, **columns):
    return {
        "id": number,
        "id_instrumento_cliente": instrument_id,
        "fecha_calibracion": day and march(day, 23),
        **columns,
    }


def make_instrument(number, serial, customer=7, model_id=None, tag=None):
    return (number, customer, model_id, serial, tag, LOAD_1)


def event(number, order_id, state_id, user_id, created_at, reason=None, load=LOAD_1):
    return (number, order_id, state_id, user_id, created_at, reason, None, None, load)


def test_accuracy_counts_null_duplicate_and_unmatched_labels(export):
    labels = [("a", 1, "X1", 20.0, 40.0)] * 2 + [
        ("b", 1, "X2", 20.0, None),
        ("c", 1, "X3", 20.0, 40.0),
    ]
    labels += [
        ("d", 1, "X4", 20.0, 40.0),
        (None, 1, "X5", None, None),
        ("e", 1, None, None, None),
        ("f", 1, "X6", 20.0, None),
    ]
    ledger = [
        read("a", 1001, " x1 ", heat="20,0625", damp=40),
        read("b", 1002, "X2", heat=20.25, damp=40),
        read("c", 1003, "X3", heat=20),
        read("d", 1004, "X4", heat=20, damp=40, cut=True),
        read("f", 1006),
    ]
    trials = [
        ("a", "m", False, make_certificate_reply(1001, "X1")),
        ("b", "M", False, make_certificate_reply(1002, "X2")),
        ("z", "n", False, None),
    ]
    assert_report = export(
        golden_dataset=labels, extraction_ledger=ledger, trial_responses=trials
    )
    assert_report(
        "accuracy_summary",
        [
            ("ledger", "serial", 8, 4, 4 / 8, 7, 4 / 7),
            ("ledger", "temperature", 8, 3, 3 / 8, 6, 3 / 6),
            ("ledger", "humidity", 8, 2, 2 / 8, 4, 2 / 4),
        ],
        where="model_label = 'ledger'",
    )
    matches_by_model = [("ledger", 4), ("trial:m", 2), ("trial:M", 1), ("trial:n", 0)]
    assert_report(
        "accuracy_summary",
        matches_by_model,
        "model_label matches",
        "field_name = 'serial'",
    )
    assert_report(
        "error_breakdown",
        [
            ("correct", "OK", 2, 0.25),
            ("correct", "NOT_EXTRACTED", 1, 0.125),
            ("wrong_value", "OK", 1, 0.125),
            ("partial_failure", "OK", 1, 0.125),
            ("total_failure", "OK", 1, 0.125),
            ("total_failure", "WARN_TRUNCATED", 1, 0.125),
            ("total_failure", "NOT_EXTRACTED", 1, 0.125),
        ],
    )
    model_pairs = [
        ("M", "m", "serial", 0, 1, 2, 5, 1 / 3),
        ("M", "n", "serial", 0, 1, 0, 7, 1.0),
        ("m", "n", "serial", 0, 2, 0, 6, 2.0),
    ]
    assert_report("compare_models", model_pairs, where="field_name = 'serial'")


def test_consensus_requires_strict_majority_of_accepted_responses(export):
    trials = [
        ("a", "m1", False, make_certificate_reply(1001, "X1", 5, 20, 40)),
        ("a", "m2", False, make_certificate_reply(1001, " x1", 5, "20,0", 40)),
        ("a", "m3", False, make_certificate_reply(1009)),
        ("b", "m1", False, make_certificate_reply(1002, "X2", 5)),
        ("b", "m2", False, make_certificate_reply(1002, None, 6)),
        ("b", "m3", True, make_certificate_reply(1002, "X2", 5)),
    ]
    consensus_row = ("a", 3, 3, "1001", "x1", date(2025, 3, 5), 20.0, 40.0, False)
    export(trial_responses=trials)(
        "model_consensus",
        [consensus_row, ("b", 3, 2, "1002", None, None, None, None, True)],
    )


def test_outlier_detection_uses_median_of_in_house_readings(export):
    temperatures = {"a": 19, "b": 20, "c": 21, "d": 22, "e": 23, "f": 35}
    ledger = [
        read(name, 1001, day=5, heat=temperature, damp=90 if name == "f" else 40)
        for name, temperature in temperatures.items()
    ]
    ledger += [
        read("on site", 1002, day=5, heat=99),
        read("orphan", 1003, day=5, heat=99),
        read("undated", 1001, heat=99),
    ]
    assert_report = export(
        extraction_ledger=ledger,
        ordenes=[make_order(1001), make_order(1002, calibracion_in_situ="si")],
    )
    assert_report(
        "ambient_outliers", [("f", "temperature", 35.0, 21.5, 0.6745 * 13.5 / 1.5)]
    )


def test_grounding_searches_full_text_of_every_file_version(export):
    ledger = [
        read("a", 1001, " ab-1 ", heat=-21.5, damp=4),
        read("b", 1002, "ZZ"),
        read("no text", 1003, "ZZ"),
    ]
    texts = [
        ("a", LOAD_1, "1001/25 40"),
        ("a", LOAD_2, " " * 20_000 + "AB-1 21,50"),
        ("b", LOAD_1, ""),
        ("no text", LOAD_1, None),
    ]
    export(extraction_ledger=ledger, certificate_texts=texts)(
        "ungrounded_values",
        [
            ("a", "nominal_humidity_pct", None, 4.0),
            ("b", "certificate_id", "1002/25", None),
            ("b", "serial_number", "ZZ", None),
        ],
    )


def test_coverage_and_conflicts_per_order(export):
    orders = [
        make_order(997, fecha_certificado=march(1)),
        make_order(1001),
        make_order(1002),
        make_order(1003),
        make_order(1004),
    ]
    ledger = [
        read("padded", "0997"),
        read("B", 1001, "X1", 5, 20, filed=LOAD_2),
        read("a", 1001, " x1", None, 20, filed=LOAD_2),
        read("z", 1001, None, 5, 21),
        read("held", 1002, cut=True),
        read("c", 1004, "X4"),
        read("d", 1004),
    ]
    events = [event(1, 1003, 6, 1, march(1)), event(2, 1002, 6, 1, None)]
    assert_report = export(
        ordenes=orders, extraction_ledger=ledger, cambios_estados_ordenes=events
    )
    assert_report(
        "certificate_coverage",
        [
            ("0997", 1, 0, "orphan", False),
            ("997", 0, 0, "missing", False),
            ("1001", 3, 0, "audited", False),
            ("1002", 0, 1, "in_review", False),
            ("1003", 0, 0, "not_due", True),
            ("1004", 2, 0, "audited", False),
        ],
    )
    assert_report(
        "conflicting_certificates",
        [("1001", 3, "a", 1, 1, 2, 0, True), ("1004", 2, "d", 1, 0, 0, 0, False)],
    )


def test_mismatches_report_first_matching_cause(export):
    orders = [make_order(1001, 1, 5), make_order(1002, 2, 5), make_order(1003, 3, None)]
    instruments = [
        make_instrument(1, "AB-12"),
        make_instrument(2, "OWN", customer=124),
        make_instrument(3, None),
    ]
    ledger = [
        read("fine", 1001, " ab-12", 5),
        read("late", 1001, "AB-12", 7),
        read("typo", 1001, "AB-21", 4),
    ]
    ledger += [
        read("own", 1002, "OWN", 5),
        read("blank", 1003, "Q", 5),
        read("orphan", 1009, "Q", 5),
    ]
    export(ordenes=orders, instrumentos_clientes=instruments, extraction_ledger=ledger)(
        "mismatch_causes",
        [
            ("late", "1001", None, 0, 2),
            ("typo", "1001", "different", 2, -1),
            ("own", "1002", "no_instrument", None, 0),
            ("blank", "1003", "missing_serial", None, None),
            ("orphan", "1009", "no_order", None, None),
        ],
    )


def test_relinking_prefers_smaller_id_and_zero_padded_ids_are_not_misfiled(export):
    orders = [
        make_order(997, 1, 3),
        make_order(10000, 1, 7),
        make_order(1001, 1, None),
        make_order(1002, 2, 9),
    ]
    instruments = [make_instrument(1, "X1"), make_instrument(2, " ")]
    ledger = [
        read("between", "?", "x1", 5),
        read("padded", "0997", "X1", 3),
        read("blank", 9999, "", 9),
    ]
    ledger += [read("undated", 9999, "X1"), read("misread", 1002, "X1", 7)]
    assert_report = export(
        ordenes=orders, instrumentos_clientes=instruments, extraction_ledger=ledger
    )
    assert_report(
        "relink_certificates",
        [
            ("between", "ERR_INVALID_FORMAT", 2, "997", 2),
            ("padded", "OK", 2, "997", 0),
            ("blank", "OK", 0, None, None),
            ("undated", "OK", 0, None, None),
        ],
    )
    assert_report(
        "misfiled_certificates", [("misread", "1002", "10000", "X1", date(2025, 3, 7))]
    )


def test_limits_are_inclusive_and_use_max_of_each_bound(export):
    limits = [
        (1, "temperature", 18.0, 27.0, "v00"),
        (2, "temperature", 20.0, 25.0, "v01"),
        (3, "temperature", 19.0, 28.0, "v01"),
    ]
    limits += [
        (4, "humidity", 20.0, None, "v00"),
        (5, "Humidity", 0.0, 99.0, "v01"),
        (6, "humidity", 0.0, 99.0, None),
    ]
    ledger = [
        read(str(temperature), 1001, heat=temperature, damp=40)
        for temperature in (18, 27, 28, None)
    ]
    export(ambiental_limits=limits, extraction_ledger=ledger)(
        "limits_by_version",
        [
            ("v00", "temperature", 18.0, 27.0, 2, 2, 0, 0),
            ("v01", "temperature", 20.0, 28.0, 2, 2, 1, 1),
            ("v00", "humidity", 20.0, None, 0, 4, 0, 0),
            ("v01", "humidity", None, None, 0, 4, 0, 0),
        ],
    )


def test_floor_coverage_reports_gaps_and_overlaps_at_day_granularity(export):
    day_ranges = [(1, 5), (6, 10), (13, 20), (20, 25), (24, 25), (24, 25), (30, 28)]
    floors = [
        (march(start).date(), march(end).date(), 0.1, 0.1) for start, end in day_ranges
    ] + [(None, date(2030, 1, 1))]
    ledger = [read(str(day), 1001, day=day) for day in (10, 11, 12, 13, 20)]
    expected = [
        (11, 12, 0, "gap", 2),
        (20, 20, 2, "overlap", 1),
        (24, 25, 3, "overlap", 0),
    ]
    export(ambiental_u=floors, extraction_ledger=ledger)(
        "check_floor_coverage",
        [
            (march(start).date(), march(end).date(), *rest)
            for start, end, *rest in expected
        ],
    )


def test_audit_as_of_excludes_later_loads_and_responses(export):
    orders = [make_order(1001, _ingested_at=load) for load in (LOAD_1, LOAD_2, LOAD_3)]
    events = [
        event(1, 1001, 3, 7, march(1)),
        event(2, 1001, 8, 7, march(2), load=LOAD_2),
        event(2, 1001, 8, 9, march(2), load=LOAD_3),
    ]
    ledger = [read("a", 1001), read("b", 1001, processed=LOAD_2.replace(hour=23))]
    export(ordenes=orders, cambios_estados_ordenes=events, extraction_ledger=ledger)(
        "audit_as_of",
        [(LOAD_1.date(), 1, 0, 1), (LOAD_2.date(), 2, 2, 0), (LOAD_3.date(), 2, 0, 0)],
        "as_of_date certificates failed undecided",
        "rule_name = 'is_duty_segregation_compliant'",
    )


def test_order_workflow_reports_break_ties_by_numeric_event_id(export):
    events = [
        event(10, 1, 2, 5, march(1)),
        event(9, 1, 1, 6, march(1)),
        event(11, 1, 5, None, march(3)),
        event(12, 1, 2, 5, march(4)),
        event(20, 2, 1, 5, march(2)),
        event(21, 2, 2, 5, march(2, 6)),
        event(30, 3, 1, 5, None),
        event(31, None, 1, 5, march(9)),
    ]
    assert_report = export(cambios_estados_ordenes=events)
    assert_report(
        "open_orders_by_day",
        [
            (march(day).date(), "2", order_count)
            for day, order_count in {1: 1, 2: 2, 3: 1, 4: 2}.items()
        ],
    )
    assert_report(
        "state_transitions",
        [
            ("1", "2", 2, 2, 1, 3.0, 6.0),
            ("2", "5", 1, 1, 0, 48.0, 48.0),
            ("5", "2", 1, 1, 0, 24.0, 24.0),
        ],
    )
    assert_report("process_variants", [("1>2>5", 1, 4, 1, 0.5), ("1>2", 1, 2, 0, 0.5)])


def test_instruments_are_linked_by_valid_identifiers_and_orders_sequenced_by_date(
    export,
):
    instruments = [
        make_instrument(10, "A1", 1, 1),
        make_instrument(9, " a1", 2, 1, "T1"),
        make_instrument(11, "B2", 2, 2, "t1"),
    ]
    instruments += [
        make_instrument(12, "S/N", 3, 1),
        make_instrument(13, "S/N", 3, 1),
        make_instrument(14, "A1", None, None, "T1"),
    ]
    orders = [
        make_order(10, 10, 5),
        make_order(9, 10, 5),
        make_order(8, 10, 12),
        make_order(7, 11, None),
        make_order(6, 99, 1),
    ]
    assert_report = export(instrumentos_clientes=instruments, ordenes=orders)
    linked_rows = [(instrument_id, "9", 3, 4) for instrument_id in ("9", "10", "11")]
    assert_report(
        "instrument_identity_groups",
        linked_rows
        + [
            (instrument_id, instrument_id, 1, 0) for instrument_id in ("12", "13", "14")
        ],
    )
    assert_report(
        "recalibration_intervals",
        [
            ("9", 1, None, None, False),
            ("10", 2, "9", 0, False),
            ("8", 3, "10", 7, True),
            ("6", 1, None, None, True),
        ],
        "order_id calibration_no previous_order_id days_since_previous is_latest",
    )


def test_history_tracks_changes_to_and_from_null_across_missed_loads(export):
    orders = [
        make_order(1, prioridad=priority, _ingested_at=load)
        for priority, load in ((1, LOAD_1), (None, LOAD_2), (1, LOAD_3))
    ]
    orders += [
        make_order(2, _ingested_at=load) for load in (LOAD_1, LOAD_3, LOAD_3)
    ] + [make_order(3)]
    events = [
        event(1, 1, 3, 7, march(1), "x"),
        event(1, 1, 3, 7, march(1, 9), None, LOAD_3),
        event(2, 1, 3, 7, None, load=LOAD_2),
    ]
    assert_report = export(ordenes=orders, cambios_estados_ordenes=events)
    assert_report(
        "order_history",
        [
            (1, 1, LOAD_1, LOAD_2),
            (1, 2, LOAD_2, LOAD_3),
            (1, 3, LOAD_3, None),
            (2, 1, LOAD_1, None),
            (3, 1, LOAD_1, None),
        ],
        "id version_no valid_from valid_to",
    )
    edits = [
        (1, LOAD_3, "created_at", "2025-03-01 00:00:00", "2025-03-01 09:00:00"),
        (1, LOAD_3, "motivo", "x", None),
    ]
    assert_report("audit_trail_edits", edits)
    assert_report(
        "deleted_at_source",
        [
            ("ordenes", 3, LOAD_1, LOAD_2, 2),
            ("cambios_estados_ordenes", 2, LOAD_2, LOAD_3, 1),
        ],
    )


def test_files_are_tracked_by_exact_name_and_unreadable_files_are_not_duplicates(
    export,
):
    valid_pdf = pdf(make_certificate_text())
    contents = {
        "b.pdf": valid_pdf,
        "B.PDF": valid_pdf,
        "old/c.pdf": valid_pdf,
        "d.txt": valid_pdf,
        "e.pdf": pdf("changed"),
    }
    contents |= {
        f"{kind}{n}.pdf": content
        for kind, content in {"empty": b"", "scan": pdf(""), "zip": b"PK"}.items()
        for n in (1, 2)
    }
    assert_report = export(
        certificate_files=[
            {"file_path": name, "file_bytes": content}
            for name, content in contents.items()
        ],
        certificate_texts=[("b.pdf", LOAD_1, make_certificate_text())] * 2
        + [("e.pdf", LOAD_2, "before\n")],
        extraction_ledger=[
            read("b.pdf", 1001),
            read("gone.pdf", 1002),
            read("held.pdf", "?"),
        ],
        ordenes=[make_order(1001)],
    )
    assert_report("duplicate_files", [("b.pdf", "B.PDF", 2, len(valid_pdf))])
    assert_report("replaced_files", [("e.pdf", LOAD_1, LOAD_2, False, 8)])
    assert_report(
        "document_status",
        [
            ("b.pdf", True, 2, "OK", "audited"),
            ("B.PDF", True, 0, None, "awaiting_text"),
            ("e.pdf", True, 1, None, "awaiting_model"),
            ("gone.pdf", False, 0, "OK", "orphan"),
            ("held.pdf", False, 0, "ERR_INVALID_FORMAT", "in_review"),
        ],
        where="pdf_filename NOT RLIKE '[12]'",
    )
