"""Tests for batch jobs: initial runs, reruns and restarts. LLM responses and corrupt files are synthetic."""

from datetime import datetime, timedelta
from itertools import permutations
from pathlib import Path

import pytest

from calibrant.jobs import documents, merging, queries
from calibrant.plans.models.certificates import stg_pdf__parsed
from calibrant.sources.schemas import FILES, LEDGER, STATE_CHANGES, TEXTS
from calibrant.sources.warehouse import INTERMEDIATE, Warehouse
from calibrant.statements import statement
from tests.awkward import generate_edge_case_tables
from tests.building import (
    LOAD_1,
    LOAD_2,
    LOAD_3,
    make_certificate_text,
    write_export_file,
    make_df,
    pdf,
    sources,
    crash_after_writes,
)
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def file_server(tmp_path) -> Path:
    folder = tmp_path / "server"
    folder.mkdir()
    (folder / "a.pdf").write_bytes(pdf(make_certificate_text()))
    (folder / "broken.PDF").write_bytes(b"\x00\xff")
    return folder


def list_stored_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*"))


def with_initial_tables(warehouse: Warehouse, **tables: list) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root, sources(**tables))


def make_backlog(size: int) -> list[tuple]:
    """Build certificate text rows with ascending file numbers and descending timestamps, so the last is the oldest."""
    return [
        (f"{i}.pdf", LOAD_1 - timedelta(days=i), make_certificate_text())
        for i in range(size)
    ]


def names(df) -> list[str]:
    return sorted(row.pdf_filename for row in df.select("pdf_filename").collect())


def test_merge_is_independent_of_batch_order(warehouse):
    batches = [
        [(1, "old", LOAD_1), (2, "deleted", LOAD_1)],
        [
            (1, "middle", LOAD_2),
            (1, "middle", LOAD_2),
            (3, "a", LOAD_2),
            (3, "b", LOAD_3),
        ],
        [(1, None, LOAD_3)],
    ]
    expected = [
        (1, None, LOAD_3, LOAD_1),
        (2, "deleted", LOAD_1, LOAD_1),
        (3, "b", LOAD_3, LOAD_2),
    ]
    for i, permutation in enumerate(permutations(batches)):
        target = warehouse.table(INTERMEDIATE, f"current_{i}", ["id"])
        for batch in [*permutation, permutation[0]]:
            merging.merge_current_state(
                make_df("id long, v string, _ingested_at timestamp_ntz", batch), target
            )
        assert_same_rows(target.read().collect(), expected)


def test_merge_skips_null_ids_and_keeps_null_values_and_timestamps(warehouse):
    schema = "v string, id long, _ingested_at timestamp_ntz"
    rows = [
        ("no id", None, LOAD_1),
        ("old", 1, LOAD_1),
        (None, 1, LOAD_2),
        ("unstamped", 1, None),
        ("", 2, None),
    ]
    target = warehouse.table(INTERMEDIATE, "current", ["id"])
    for batch in ([], rows * 2, [], rows):
        merging.merge_current_state(make_df(schema, batch), target)
        assert target.read().columns == ["id", "v", "_ingested_at", "first_ingested_at"]
    assert_same_rows(
        target.read().collect(), [(1, None, LOAD_2, LOAD_1), (2, "", None, None)]
    )


def make_calibration_load(load_ts: datetime, order_by_event: dict[int, int | None]):
    """Build a load of calibration events, reusing each event ID as the user ID."""
    rows = [
        (event_id, order_id, 3, event_id, LOAD_1, None, None, None, load_ts)
        for event_id, order_id in order_by_event.items()
    ]
    return make_df(STATE_CHANGES, rows)


def test_load_rewrites_only_changed_orders(warehouse):
    def apply_and_get_rewritten_ids(load_df) -> set:
        prior_write_count = len(table.writes())
        milestones.apply(load_df)
        return {
            row.order_id
            for write in table.writes()[prior_write_count:]
            for row in table.read_writes(write).collect()
        }

    milestones = merging.live_milestones(warehouse)
    table = milestones.table
    milestones.apply(make_calibration_load(LOAD_1, {1: 10, 2: 20, 3: 30, 4: None}))
    updated_df = make_calibration_load(LOAD_2, {1: 10, 2: 30, 3: 30, 4: None, 5: 50})
    assert apply_and_get_rewritten_ids(updated_df) == {"20", "30", "50"}
    assert apply_and_get_rewritten_ids(updated_df) == set()
    stored_df = table.read().select("order_id", "user_calibrated")
    assert_same_rows(
        stored_df.collect(), [("10", "1"), ("30", "2"), (None, "4"), ("50", "5")]
    )


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_interrupted_refresh_recovers_even_if_next_load_reverts_the_change(
    warehouse, monkeypatch, writes
):
    def load_and_refresh(load_ts: datetime, order_by_event: dict[int, int]):
        target = Warehouse(warehouse.spark, warehouse.root)
        log = target.log(STATE_CHANGES)
        milestones = merging.live_milestones(target)
        log.append(make_calibration_load(load_ts, order_by_event))
        milestones.catch_up(log)
        return milestones.table.read()

    load_and_refresh(LOAD_1, {1: 10})
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        crash_after_writes(patched, writes)
        load_and_refresh(LOAD_2, {1: 20, 2: 30})
    stored_df = load_and_refresh(LOAD_3, {1: 10, 2: 30})
    assert_same_rows(
        stored_df.select("order_id", "user_calibrated").collect(),
        [("10", "1"), ("30", "2")],
    )


def test_incremental_milestone_refresh_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    log = generate_edge_case_tables()[STATE_CHANGES]
    latest_load_ts = max(row[-1] for row in log)
    write_export_file(
        tmp_path, STATE_CHANGES, [row for row in log if row[-1] < latest_load_ts]
    )
    before, after = (
        run_sql(statement("int_orders_pivoted"), folder)[1]
        for folder in (str(tmp_path), awkward_dir)
    )
    existing_ids = {row[0] for row in before}
    expected = [
        (
            *row,
            (
                "unchanged"
                if row in before
                else "updated" if row[0] in existing_ids else "inserted"
            ),
        )
        for row in after
    ]
    assert_same_rows(queries.refresh_milestones(spark, awkward_dir).collect(), expected)


def test_findings_are_opened_resolved_and_reopened(warehouse):
    def register_outcomes(run_id: str, **outcomes: str) -> dict[str, str]:
        rows = [(name, "rule", "1234", outcome) for name, outcome in outcomes.items()]
        findings_df = make_df(
            "pdf_filename string, rule_name string, order_id string, outcome string",
            rows,
        )
        return dict(
            merging.register_findings(findings_df, warehouse, run_id)
            .select("pdf_filename", "status")
            .collect()
        )

    assert register_outcomes("1", a="fail", b="fail", d="unknown") == {
        "a": "new",
        "b": "new",
    }
    for _ in range(2):
        assert register_outcomes("2", a="fail", b="unknown", c="fail") == {
            "a": "open",
            "b": "resolved",
            "c": "new",
        }
    assert register_outcomes("3", b="fail", c="fail") == {
        "a": "resolved",
        "b": "open",
        "c": "open",
    }
