"""Override model-extracted certificate values with manually reviewed values.

The ledger and ``fct_audit`` are not modified, so accuracy metrics still reflect only the model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.functions.replies import OK
from calibrant.operators.joins import lookup_join
from calibrant.operators.shaping import alias_columns
from calibrant.plans.compliance.findings import (
    FAIL,
    UNKNOWN,
    aggregate_rule_outcomes,
    list_rules_with_outcome,
)
from calibrant.plans.models.catalog import Lab
from calibrant.sources.warehouse import ANALYTICS, Warehouse

# Maps each correctable field to the SQL expression that reads it from a review answer.
REVIEW_FIELD_EXPRESSIONS = {
    "order_id": "CAST(true_order_id AS STRING)",
    "serial_number": "true_serial_number",
    "nominal_temperature_c": "true_temperature",
    "nominal_humidity_pct": "true_humidity",
}
DISPUTED, RELEASED = "disputed", "released"


def review_certificates(parsed: DataFrame, answers: DataFrame) -> DataFrame:
    """Apply review answers to each certificate, adding ``review_status`` and the original values as ``extracted``.

    Answers that conflict on any field are marked disputed and not applied. A file rejected by triage
    is released only if a review supplies its order id.
    """
    answer_columns = {
        field: F.expr(expression)
        for field, expression in REVIEW_FIELD_EXPRESSIONS.items()
    }
    answers_by_file = answers.groupBy("pdf_filename").agg(
        F.struct(
            *alias_columns(
                {field: F.min(column) for field, column in answer_columns.items()}
            )
        ).alias("read"),
        F.greatest(
            *(F.min(column) != F.max(column) for column in answer_columns.values())
        ).alias("is_disputed"),
    )
    answer = F.col("read")
    is_rejected = F.col("ai_status") != OK
    resolved_values = {
        field: F.coalesce(F.when(~F.col("is_disputed"), answer[field]), field)
        for field in REVIEW_FIELD_EXPRESSIONS
    }
    status = (
        F.when(F.col("is_disputed").isNull(), "unreviewed")
        .when(F.col("is_disputed"), DISPUTED)
        .when(
            is_rejected,
            F.when(answer["order_id"].isNotNull(), RELEASED).otherwise("held"),
        )
        .when(
            F.struct(*alias_columns(resolved_values))
            != F.struct(*REVIEW_FIELD_EXPRESSIONS),
            "corrected",
        )
        .otherwise("confirmed")
    )
    updates = {
        **resolved_values,
        "extracted": F.struct(*REVIEW_FIELD_EXPRESSIONS),
        "review_status": status,
    }
    return (
        parsed.join(answers_by_file, "pdf_filename", "left")
        .withColumns(updates)
        .drop("read", "is_disputed")
    )


def apply_manual_reviews(target: Warehouse, answers: DataFrame) -> DataFrame:
    """Audit the reviewed certificates and return each with its failed and unknown rules.

    Overwrites four tables: ``reviewed_certificates``, ``reviewed_audit``, ``awaiting_review``, and
    ``unused_answers``, which holds answers that are disputed or match no file in the ledger.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return target.replace_table(ANALYTICS, name, df)

    lab, status = Lab(target), F.col("review_status")
    reviewed = write_table(
        "reviewed_certificates", review_certificates(lab["stg_pdf__parsed"], answers)
    )
    is_auditable = (F.col("ai_status") == OK) | (status == RELEASED)
    audit_results = write_table(
        "reviewed_audit",
        lab.audit_of(reviewed.filter(is_auditable).withColumn("ai_status", F.lit(OK))),
    )
    write_table(
        "awaiting_review", reviewed.filter(~is_auditable | (status == DISPUTED))
    )
    answers_with_status = lookup_join(
        answers, reviewed.select("pdf_filename", status), "pdf_filename"
    )
    write_table(
        "unused_answers",
        answers_with_status.filter(status.isNull() | (status == DISPUTED)),
    )

    rule_columns = alias_columns(
        {
            "failed_rules": list_rules_with_outcome(FAIL),
            "unknown_rules": list_rules_with_outcome(UNKNOWN),
        }
    )
    findings = aggregate_rule_outcomes(audit_results).select(
        "pdf_filename", *rule_columns
    )
    return reviewed.select(
        "pdf_filename", "ai_status", status, *REVIEW_FIELD_EXPRESSIONS
    ).join(findings, "pdf_filename", "left")
