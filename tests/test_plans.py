"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.cli import REPORTS
from calibrant.jobs.merging import merge_current_state
from calibrant.operators.joins import lookup_join, prefilter_lookup_table
from calibrant.operators.spreading import (
    estimate_sort_partitions,
    repartition_small_input,
)
from calibrant.plans.models.catalog import Lab
from calibrant.sources.export import Export
from calibrant.sources.schemas import BRANDS
from tests.building import LOAD_1, LOAD_2, write_export_file, settings


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_audit_runs_in_jvm_and_parses_each_response_once(spark, sample_dir):
    plan = get_executed_plan(Lab.open(spark, sample_dir)["fct_audit"])
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert plan.count("parseJson") == 1


def test_audit_does_not_require_broadcast(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|Cartesian",
            get_executed_plan(Lab.open(spark, sample_dir)["fct_audit"]),
        )


def test_staging_deduplicates_before_shuffle(spark, sample_dir):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(Lab.open(spark, sample_dir)["stg_orders"]),
    )


def test_merge_scans_source_once_and_deduplicates_before_shuffle(
    spark, warehouse, tmp_path, monkeypatch
):
    write_export_file(tmp_path, BRANDS, [(1, "old", LOAD_1), (1, "new", LOAD_2)] * 2)
    source_df = Export(spark, str(tmp_path))[BRANDS]
    target_table = warehouse.merged(BRANDS)
    merge_current_state(source_df, target_table)
    upserted_dfs = []
    monkeypatch.setattr(target_table, "upsert", upserted_dfs.append)
    merge_current_state(source_df, target_table)
    plan = get_executed_plan(*upserted_dfs)
    # One of the two scans reads the target table.
    assert plan.count("FileScan") == 2
    assert re.search(r"Exchange.*\n.*partial_max_by", plan)


def test_audit_as_of_shuffles_only_sign_off_values(spark, awkward_dir):
    plan = get_executed_plan(REPORTS["audit_as_of"](spark, awkward_dir))
    assert re.search(
        r"partial_collect_set.*\n.*Project.*id_estado.* THEN created_at", plan
    )


def test_sort_partitions_scale_with_table_size_up_to_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5000)
    small, large, huge = (
        estimate_sort_partitions(session.range(size)) for size in (0, 10**9, 10**12)
    )
    assert spark.sparkContext.defaultParallelism == small < large < huge == 5000


def test_uniqueness_checks_scan_and_shuffle_each_log_once(spark, sample_dir):
    plan = get_executed_plan(REPORTS["check_unique"](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (5, 5)


@pytest.mark.parametrize(
    ("report", "unread"),
    [
        ("audit_findings", "motivo"),
        ("document_status", "file_bytes|raw_text"),
        ("new_files", "file_bytes|raw_text"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, sample_dir, report, unread):
    assert not re.search(unread, get_executed_plan(REPORTS[report](spark, sample_dir)))


def test_lookup_join_splits_skewed_key_against_aggregated_table(spark):
    skewed_df = spark.range(0, 300_000, 1, 16).withColumn(
        "k", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("k").agg(F.min("id").alias("first")), "k"
        )
        assert (
            largest_partition_fraction(
                joined_df.filter(~F.col("id").eqNullSafe(F.col("first") - 1))
            )
            < 0.2
        )


def test_lookup_prefilter_broadcasts_only_small_batches(spark):
    lookup_df = spark.range(10**9)
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        get_executed_plan(prefilter_lookup_table(lookup_df, spark.range(10), "id")),
    )
    assert prefilter_lookup_table(lookup_df, spark.range(10**8), "id") is lookup_df


def test_repartitions_small_inputs_but_not_trivial_or_large_inputs(spark):
    trivial_df, small_df, large_df = (
        spark.range(0, size, 1, 1) for size in (10, 100_000, 10**12)
    )
    assert repartition_small_input(trivial_df) is trivial_df
    assert repartition_small_input(large_df) is large_df
    assert largest_partition_fraction(
        repartition_small_input(small_df)
    ) == pytest.approx(1 / spark.sparkContext.defaultParallelism, rel=0.01)
