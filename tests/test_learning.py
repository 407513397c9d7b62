"""Tests for the ML models on held-out data."""

import math
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from calibrant.functions.times import instant
from calibrant.operators.joins import restrict_to_batch
from calibrant.plans.learning import TEST_PERIOD_START, field_tagger, queries
from calibrant.plans.learning.extraction_errors import predict_extraction_errors
from calibrant.plans.learning.layouts import assign_families, cluster_layouts
from calibrant.plans.learning.turnaround import predict_turnaround
from calibrant.plans.models.accuracy import fct_ai_accuracy
from calibrant.plans.models.catalog import Lab
from calibrant.sources.schemas import LABELS, TEXTS
from calibrant.statements import statement
from tests.building import LOAD_1, make_certificate_text, make_df, sources
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def large_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))


def test_error_risk_meets_auc_threshold_on_test_split(spark, large_dir):
    scored = queries.predict_extraction_errors(spark, large_dir).toPandas()
    assert scored.risk.between(0, 1).all()
    test = scored[scored.data_split == "test"]
    has_error = test.has_error.astype(bool)
    roc_auc = (test.risk.rank()[has_error].mean() - (has_error.sum() + 1) / 2) / (
        ~has_error
    ).sum()
    assert roc_auc >= 0.8


def test_error_risk_splits_by_date_without_label_leakage(spark, awkward_dir):
    lab = Lab.open(spark, awkward_dir)
    scored_df = queries.predict_extraction_errors(spark, awkward_dir)
    sql = f"""
        SELECT pdf_filename,
            CASE WHEN has_error IS NULL THEN 'unlabelled' WHEN year(file_timestamp) < 2025 THEN 'train' ELSE 'test' END
                AS data_split,
            has_error
        FROM ({statement("accepted_certificates")})
        LEFT JOIN (
            SELECT pdf_filename, bool_or(
                true_serial_number IS NOT NULL AND NOT is_serial_match
                OR true_temperature IS NOT NULL AND NOT is_temperature_match
                OR true_humidity IS NOT NULL AND NOT is_humidity_match
            ) AS has_error
            FROM ({statement("fct_ai_accuracy")})
            GROUP BY pdf_filename
        ) USING (pdf_filename)"""
    assert_matches_sql(scored_df.drop("risk"), sql, awkward_dir)

    train_labels_df = restrict_to_batch(
        lab[LABELS], scored_df.where("data_split = 'train'")
    )
    rescored_df = predict_extraction_errors(
        lab["stg_pdf__parsed"], lab[TEXTS], train_labels_df
    )
    assert_same_rows(
        *(
            df.select("pdf_filename", "risk").collect()
            for df in (rescored_df, scored_df)
        )
    )


def test_turnaround_model_beats_median_baseline_on_test_split(spark, sample_dir):
    orders = queries.predict_turnaround(spark, sample_dir).toPandas()
    train, test = (orders[orders.data_split == split] for split in ("train", "test"))
    model_mae = (test.actual_days - test.predicted_days).abs().mean()
    baseline_mae = (test.actual_days - train.actual_days.median()).abs().mean()
    assert model_mae <= 0.7 * baseline_mae


def test_turnaround_model_scores_all_entered_orders_without_label_leakage(
    spark, awkward_dir
):
    scored_df = queries.predict_turnaround(spark, awkward_dir)
    sql = f"""
        SELECT order_id,
            CASE WHEN ts_uploaded IS NULL THEN 'open' WHEN year(ts_entered) < 2025 THEN 'train' ELSE 'test' END
                AS data_split,
            date_diff('second', ts_entered, ts_uploaded) / 86400 AS actual_days
        FROM ({statement("stg_orders")}) JOIN ({statement("int_orders_pivoted")}) USING (order_id)
        WHERE ts_entered IS NOT NULL"""
    assert_matches_sql(scored_df.drop("predicted_days"), sql, awkward_dir)
    assert all(0 <= row.predicted_days < math.inf for row in scored_df.collect())

    lab = Lab.open(spark, awkward_dir)
    in_test_period = F.col("ts_entered") >= instant(TEST_PERIOD_START)
    delayed_upload_ts = F.when(
        in_test_period, F.col("ts_entered") + timedelta(days=900)
    ).otherwise(F.col("ts_uploaded"))
    milestones_df = lab["int_orders_pivoted"].withColumn(
        "ts_uploaded", delayed_upload_ts
    )
    rescored_df = predict_turnaround(
        lab["stg_orders"],
        milestones_df,
        lab["stg_customer_instruments"],
        lab["stg_models"],
    )
    assert_same_rows(
        *(
            df.select("order_id", "predicted_days").collect()
            for df in (rescored_df, scored_df)
        )
    )


def test_cluster_layouts_reports_failure_rates_per_family():
    texts = {
        **{
            f"plain{i}": make_certificate_text(serial=str(i)) + "Some prose.\n" * i
            for i in range(6)
        },
        "plain, no date": make_certificate_text().replace(
            "Calibrado el: 5/3/2025\n", ""
        ),
        **{
            f"grid{i}": f"Serial | Day | Heat | Damp\n{i} | 1/1/2025 | 20 | 40\n"
            for i in range(4)
        },
        **{"empty": "", "null": None, "stray": "Invoice: 7\n"},
    }
    ledger = [
        (name, LOAD_1, False, "{}" if "grid" in name else '{"id": "1234/25"}')
        for name in texts
    ]
    duplicated_texts = [(name, LOAD_1, text) for name, text in texts.items()] * 2
    lab = Lab(sources(certificate_texts=duplicated_texts, extraction_ledger=ledger))
    families_df = cluster_layouts(
        lab[TEXTS], lab["stg_pdf__parsed"], make_df(LABELS, [("grid0", 1, "0")])
    )
    assert_same_rows(
        families_df.select(
            "example_file", "layouts", "documents", "rejected_rate", "label_error_rate"
        ).collect(),
        [
            ("plain0", 2, 7, 0.0, None),
            ("grid0", 1, 4, 1.0, 1.0),
            ("empty", 1, 2, 0.0, None),
            ("stray", 1, 1, 0.0, None),
        ],
    )


def test_one_family_per_template_regardless_of_template_count_or_frequency():
    def render_template(template: str, fields: str) -> str:
        return "".join(
            f"The {'very ' * 9}long caption {field} of template {template}: 1\n"
            for field in fields
        )

    variants = ["uvwxyz"] * 60 + ["uvwxy"] * 40 + ["uvxyz", "uvwxyzt"]
    texts = [
        (f"{template}{i}", LOAD_1, render_template(template, fields))
        for template in "abcdefghijklmnopqrst"
        for i, fields in enumerate(variants)
    ]
    lab = Lab(
        sources(
            certificate_texts=[*texts, ("rare", LOAD_1, render_template("rare", "uv"))],
            extraction_ledger=[("rare", LOAD_1)],
        )
    )
    families_df = cluster_layouts(lab[TEXTS], lab["stg_pdf__parsed"], lab[LABELS])
    expected = [(4, len(variants), None)] * 20 + [(1, 1, 1.0)]
    assert_same_rows(
        families_df.select("layouts", "documents", "rejected_rate").collect(), expected
    )


def test_rare_variants_cluster_together_when_frequent_layout_dominates_shared_buckets(
    spark,
):
    rows = [
        (list("abcdefghijklmnopqrst"), 50),
        (list("abcx"), 2),
        (list("abcy"), 1),
        (list("azw"), 1),
    ]
    assigned_df = assign_families(
        spark.createDataFrame(rows, "layout array<string>, documents long")
    )
    family_by_layout = {
        "".join(row.layout): row.family_id for row in assigned_df.collect()
    }
    assert (
        family_by_layout["abcx"] == family_by_layout["abcy"]
        and len(set(family_by_layout.values())) == 3
    )


def test_tagger_extracts_serial_number_without_digits(spark, sample_dir):
    lab = Lab.open(spark, sample_dir)
    document_df = make_df(
        TEXTS, [("a.pdf", LOAD_1, make_certificate_text(serial="ABCDEF"))]
    )
    fields_df = field_tagger.tag_fields(
        document_df,
        field_tagger.build_training_examples(lab[TEXTS], lab["stg_pdf__parsed"]),
    )
    assert fields_df.select("certificate_id", "serial_number").collect() == [
        ("1234/25", "ABCDEF")
    ]
