"""Entry points that each build one model from a data directory.

Views are registered in the session under their model names, and views over a warehouse reflect later
writes to it. Tables are written to the warehouse at ``target``, or to a new one in the cluster's shared
directory, then read back and returned.
"""

from pyspark.sql import DataFrame, SparkSession

from calibrant.plans.models import audit, certificates
from calibrant.plans.models.catalog import VIEW, Lab, build_model_catalog, publish_model
from calibrant.plans.models.settings import load_settings
from calibrant.sources.schemas import LEDGER
from calibrant.sources.warehouse import (
    ANALYTICS,
    INTERMEDIATE,
    Warehouse,
    open_sources,
    open_workspace,
)


def _publish_view(
    spark: SparkSession, data_dir: str, name: str, id_format: str | None = None
) -> DataFrame:
    sources = open_sources(spark, data_dir)
    warehouse = (
        sources if isinstance(sources, Warehouse) else open_workspace(spark, data_dir)
    )
    settings = load_settings(warehouse)
    models = build_model_catalog(
        settings._replace(id_format=id_format or settings.id_format)
    )

    def publish_with_dependencies(model_name: str) -> DataFrame:
        for upstream in models[model_name].inputs:
            if upstream in models and models[upstream].stored_as == VIEW:
                publish_with_dependencies(upstream)
        return publish_model(warehouse, model_name, models[model_name])

    return publish_with_dependencies(name)


def _open_lab_and_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[Lab, Warehouse]:
    """Return a ``Lab`` configured with the target warehouse's settings, along with that warehouse."""
    warehouse = open_workspace(spark, data_dir, target)
    return Lab.open(spark, data_dir, load_settings(warehouse)), warehouse


def stg_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each brand."""
    return _publish_view(spark, data_dir, "stg_brands")


def stg_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each instrument model."""
    return _publish_view(spark, data_dir, "stg_models")


def stg_customer_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer instrument."""
    return _publish_view(spark, data_dir, "stg_customer_instruments")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each work order, with the priority and on-site flag decoded."""
    return _publish_view(spark, data_dir, "stg_orders")


def stg_order_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each state change event."""
    return _publish_view(spark, data_dir, "stg_order_state_changes")


def dim_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return external customers' instruments with their model and brand."""
    return _publish_view(spark, data_dir, "dim_instruments")


def stg_pdf__parsed(
    spark: SparkSession, data_dir: str, id_format: str | None = None
) -> DataFrame:
    """Return typed certificate fields and a validation status for every response in the ledger."""
    return _publish_view(spark, data_dir, "stg_pdf__parsed", id_format)


def response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's fields as strings, before casting or validation."""
    fields = certificates.with_response_fields(Lab.open(spark, data_dir)[LEDGER])
    return fields.select("pdf_filename", *certificates.TEXT_FIELDS)


def review_queue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the manual review queue of responses that validation excludes from the audit."""
    lab, warehouse = _open_lab_and_warehouse(spark, data_dir, target)
    queue = certificates.review_queue(lab[LEDGER], lab.settings.id_format)
    return warehouse.replace_table(ANALYTICS, "review_queue", queue)


def int_orders_pivoted(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of milestone timestamps, responsible users and stage durations for each order."""
    lab, warehouse = _open_lab_and_warehouse(spark, data_dir, target)
    return warehouse.replace_table(
        INTERMEDIATE, "int_orders_pivoted", lab["int_orders_pivoted"]
    )


def fct_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the compliance audit table, with eight verdicts for every accepted certificate."""
    lab, warehouse = _open_lab_and_warehouse(spark, data_dir, target)
    return warehouse.replace_table(ANALYTICS, "fct_audit", lab.verdicts())


def audit_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit rows with the input values of each verdict, so that an auditor can trace it."""
    return Lab.open(spark, data_dir).audit_evidence().select(*audit.EVIDENCE_COLUMNS)


def fct_ai_accuracy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table comparing ground-truth labels with the extracted serial number, temperature and humidity."""
    lab, warehouse = _open_lab_and_warehouse(spark, data_dir, target)
    return warehouse.replace_table(ANALYTICS, "fct_ai_accuracy", lab["fct_ai_accuracy"])
