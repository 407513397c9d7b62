"""Tests that compare the generic operators with brute-force results."""

import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from calibrant.operators.checks import check_freshness, check_not_null, check_unique
from calibrant.operators.components import connected_components
from calibrant.operators.joins import (
    attach_parameters,
    effective_date_join,
    lookup_join,
    new_files,
    filter_pending,
    restrict_to_batch,
)
from calibrant.operators.quantiles import quantile, rank_values
from calibrant.operators.snapshots import (
    get_current_rows,
    classify_changes,
    latest_per_key,
    detect_row_changes,
    stamp_snapshot,
)
from calibrant.operators.timelines import OPEN_END_DATE, join_timeline, build_timeline
from calibrant.plans.history.compaction import compact_log, restore_load
from calibrant.plans.quality.logs import failing_ids, summarize_id_checks
from calibrant.sources.schemas import INSTRUMENTS, STATE_CHANGES
from tests.awkward import generate_edge_case_tables
from tests.building import LOAD_1, LOAD_2, LOAD_3, make_df
from tests.comparing import assert_same_rows


def test_quantiles_are_exact():
    rng = random.Random(0)
    groups = {
        size: [rng.choice([-1.5, 2.0, rng.random()]) for _ in range(size)]
        for size in (1, 2, 3, 10, 501)
    }
    df = make_df(
        "g int, v double",
        [(size, value) for size, values in groups.items() for value in [*values, None]],
    )
    probabilities = [0.0, 0.5, 0.9, 1.0]
    result_df = (
        rank_values(df, ["g"], F.col("v"))
        .groupBy("g")
        .agg(*map(quantile, probabilities))
    )
    expected = [
        (size, *np.quantile(values, probabilities).tolist())
        for size, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("task_edges", [0, 20, 100_000])
def test_connected_components_handles_long_chains_and_large_star_graphs(task_edges):
    chain = random.Random(0).sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7000, 7001),
        (7001, 7000),
        (9, 9),
    ]
    expected = [
        *((node, -50) for node in chain),
        *((node, 1000) for node in [*range(1000, 1500), 5000]),
        *[(7000, 7000), (7001, 7000)],
    ]
    assert_same_rows(
        connected_components(make_df("a long, b long", edges), task_edges).collect(),
        expected,
    )


@pytest.mark.parametrize("seed", [1, 3])
def test_get_current_rows_returns_latest_row_per_id(seed):
    rows = generate_edge_case_tables(seed)[STATE_CHANGES]
    latest_by_id = {row[0]: row for row in sorted(rows, key=lambda row: row[-1])}
    assert_same_rows(
        get_current_rows(make_df(STATE_CHANGES, rows)).collect(),
        list(latest_by_id.values()),
    )


@pytest.mark.parametrize("copies", [1, 10_000_000])
def test_get_current_rows_retains_deleted_and_null_ids_at_any_log_size(spark, copies):
    old_rows = [(None, LOAD_1), (None, LOAD_2), (77, LOAD_2), (5, LOAD_1)]
    latest_load_df = spark.range(copies).select(
        F.lit(5), F.lit(str(LOAD_3)).cast("timestamp_ntz")
    )
    log_df = make_df("id long, _ingested_at timestamp_ntz", old_rows).union(
        latest_load_df
    )
    assert_same_rows(
        get_current_rows(log_df).collect(), [(None, LOAD_2), (77, LOAD_2), (5, LOAD_3)]
    )


def test_latest_per_key_breaks_ties_on_secondary_sort_columns():
    df = make_df(
        "k string, a int, b int",
        [(None, 1, 1), (None, 1, 2), ("x", 2, None), ("x", 1, 9)],
    )
    assert_same_rows(
        latest_per_key(df, "k", ["a", "b"]).collect(), [(None, 1, 2), ("x", 2, None)]
    )


def test_stamp_snapshot_truncates_to_seconds_adds_load_timestamp_and_uppercases_columns():
    naive_ts = datetime(2024, 3, 10, 2, 30, 59, 750_000)
    utc_ts = naive_ts.replace(tzinfo=timezone.utc)
    source_df = make_df(
        "id int, at timestamp_ntz, zoned timestamp, s string",
        [(1, naive_ts, utc_ts, " ")],
    )
    snapshot_df = stamp_snapshot(source_df, LOAD_1 + timedelta(seconds=0.9))
    assert snapshot_df.columns == ["ID", "AT", "ZONED", "S", "_INGESTED_AT"]
    assert snapshot_df.collect() == [
        (1, *[naive_ts.replace(microsecond=0)] * 2, " ", LOAD_1)
    ]


def test_classify_changes_is_null_safe():
    before_df = make_df("k int, v int", [(None, None), (1, None), (2, 2)])
    after_df = make_df("k int, v int", [(None, None), (1, 1), (3, None)])
    expected = [(None, None, "unchanged"), (1, 1, "updated"), (3, None, "inserted")]
    assert_same_rows(classify_changes(before_df, after_df, "k").collect(), expected)


def test_detect_row_changes_reports_reverts_and_ignores_gaps():
    rows = [
        (1, "a", LOAD_1),
        (1, None, LOAD_2),
        (1, "a", LOAD_3),
        (2, "b", LOAD_1),
        (2, "b", LOAD_3),
    ]
    changes_df = detect_row_changes(
        make_df("id long, v string, _ingested_at timestamp_ntz", rows * 2), ["v"]
    )
    assert sorted(changes_df.collect()) == [
        (1, LOAD_1, "a", None),
        (1, LOAD_2, None, ("a",)),
        (1, LOAD_3, "a", (None,)),
        (2, LOAD_1, "b", None),
    ]


def test_join_timeline_splits_periods_at_change_dates():
    day_1, day_2, day_3 = (load_ts.date() for load_ts in (LOAD_1, LOAD_2, LOAD_3))
    changes = [
        ("k", LOAD_2, "overtaken"),
        ("k", LOAD_2 + timedelta(hours=1), "a"),
        ("k", LOAD_3, "b"),
    ]
    timeline_df = build_timeline(
        make_df("key string, at timestamp_ntz, v string", changes), "key", "at"
    )
    df = make_df(
        "key string, since date, until date",
        [("k", day_1, OPEN_END_DATE), ("other", day_1, day_3)],
    )
    expected = [
        ("k", day_1, day_2, None),
        ("k", day_2, day_3, "a"),
        ("k", day_3, OPEN_END_DATE, "b"),
    ]
    assert_same_rows(
        join_timeline(df, timeline_df, "key").collect(),
        [*expected, ("other", day_1, day_3, None)],
    )


def test_each_load_can_be_restored_from_compacted_log():
    rows = generate_edge_case_tables()[INSTRUMENTS]
    compacted_log = compact_log(make_df(INSTRUMENTS, rows))
    for load_ts in {datetime(2026, 4, 10), *(row[-1] for row in rows)}:
        assert_same_rows(
            restore_load(compacted_log, load_ts).collect(),
            list({row for row in rows if row[-1] == load_ts}),
        )


def test_lookup_joins_are_null_safe_and_case_sensitive():
    df = make_df("pdf_filename string", [("a",), ("a",), ("A",), (None,)])
    lookup_df = make_df("pdf_filename string, v int", [("a", 1), (None, 2)])
    assert_same_rows(
        lookup_join(df, lookup_df, "pdf_filename").collect(),
        [("a", 1), ("a", 1), ("A", None), (None, 2)],
    )
    assert_same_rows(
        restrict_to_batch(df, lookup_df).collect(), [("a",), ("a",), (None,)]
    )
    assert (
        filter_pending(df, lookup_df, "pdf_filename").collect()
        == new_files(df, lookup_df).collect()
        == [("A",)]
    )


def test_attach_parameters_preserves_row_count():
    df = make_df("k int", [(1,), (2,)])
    assert attach_parameters(df, make_df("p int", [(7,)])).collect() == [(1, 7), (2, 7)]
    assert attach_parameters(df, make_df("p int")).collect() == [(1, None), (2, None)]
    with pytest.raises(Py4JJavaError, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        attach_parameters(df, make_df("p int", [(7,), (8,)])).collect()


def test_effective_date_join_matches_all_covering_periods():
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 6, 1),
        date(2026, 1, 1),
        None,
    ]
    periods = [(start, end) for start in days[1:] for end in days]
    expected = [
        (day, *period)
        for day in days
        for period in [
            bounds
            for bounds in periods
            if day and all(bounds) and bounds[0] <= day <= bounds[1]
        ]
        or [(None, None)]
    ]
    joined_df = effective_date_join(
        make_df("d date", [(day,) for day in days]),
        make_df("s date, e date", periods),
        "d",
        "s",
        "e",
    )
    assert_same_rows(joined_df.collect(), expected)


def test_null_and_duplicate_keys_are_reported_separately():
    df = make_df(
        "k int, v string", [(1, ""), (1, None), (None, None), (None, " "), (2, "x")]
    )
    null_violations = [
        (1, None, "v"),
        (None, None, "k"),
        (None, None, "v"),
        (None, " ", "k"),
    ]
    assert_same_rows(check_not_null(df, ["k", "v"]).collect(), null_violations)
    assert check_unique(df, "k").collect() == [(1, 2)]


def test_failed_id_check_does_not_block_other_checks():
    log_df = make_df("id long, _ingested_at timestamp_ntz", [(None, LOAD_1)] * 2)
    failures_df = failing_ids(log_df).withColumn("table_name", F.lit("t"))
    expected = [
        ("id_not_null", 2, 2, "fail"),
        ("id_unique", 0, 0, "pass"),
        ("id_unique_per_load", 0, 0, "pass"),
    ]
    assert_same_rows(
        summarize_id_checks(failures_df, ["t"]).drop("table_name").collect(), expected
    )


def test_freshness_thresholds_are_exclusive():
    ages = [
        timedelta(hours=-1),
        *(
            timedelta(hours=hours, seconds=seconds)
            for hours in (48, 72)
            for seconds in (0, 1)
        ),
    ]
    freshness_df = check_freshness(
        make_df("at timestamp_ntz", [(LOAD_1,)]), "at", [LOAD_1 + age for age in ages]
    )
    assert [row.status for row in freshness_df.collect()] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]
