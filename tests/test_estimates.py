"""Tests that compare approximate results with exact results."""

import math

import numpy as np
import pytest

from calibrant.plans.evaluation.queries import accuracy_intervals
from calibrant.plans.process.queries import (
    approx_cycle_time_quantiles,
    approx_orders_per_user,
)
from calibrant.statements import statement
from tests.comparing import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = f"""
        SELECT coalesce(CAST(year(ts_entered) AS VARCHAR), 'all'), stage, list(duration ORDER BY duration)
        FROM ({statement("stage_durations")})
        WHERE ts_entered IS NOT NULL
        GROUP BY stage, ROLLUP (year(ts_entered))"""
    exact = {(year, stage): values for year, stage, values in run_sql(sql, folder)[1]}
    estimated = approx_cycle_time_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimated) == sorted(
        (*key, len(values)) for key, values in exact.items()
    )
    for year, stage, size, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = max(math.floor((probability - 0.005) * size), 1)
            max_rank = min(math.ceil((probability + 0.005) * size) + 1, size)
            assert (
                exact[year, stage][min_rank - 1]
                <= estimate
                <= exact[year, stage][max_rank - 1]
            )


def test_approx_order_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT CAST(id_usuario AS VARCHAR), coalesce(CAST(year(created_at) AS VARCHAR), 'all'),
            count(*), count(DISTINCT id_orden)
        FROM cambios_estados_ordenes
        WHERE id_usuario IS NOT NULL AND id_orden IS NOT NULL AND created_at IS NOT NULL
        GROUP BY id_usuario, ROLLUP (year(created_at))"""
    exact = sorted(run_sql(sql, folder)[1])
    estimated = sorted(approx_orders_per_user(spark, folder).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_bootstrap_intervals_match_binomial_distribution_and_are_deterministic(
    spark, folder
):
    intervals = sorted(accuracy_intervals(spark, folder).collect())
    summary = sorted(run_sql(statement("accuracy_summary"), folder)[1])
    assert [row[:4] for row in intervals] == [(*row[:3], row[4]) for row in summary]
    for _, _, size, accuracy, low, high in intervals:
        pmf = np.ones(1)
        for _ in range(size):
            pmf = np.convolve(pmf, [1 - accuracy, accuracy])
        exact = np.searchsorted(pmf.cumsum(), [0.025, 0.975]) / size
        assert [low, high] == pytest.approx(
            exact, abs=0.5 * math.sqrt(accuracy * (1 - accuracy) / size) + 1 / size
        )
    assert sorted(accuracy_intervals(spark, folder).collect()) == intervals


def test_intervals_are_null_without_labels(spark, empty_dir):
    assert [row[2:] for row in accuracy_intervals(spark, empty_dir).collect()] == [
        (0, None, None, None)
    ] * 3
