"""Compliance reports that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from calibrant.plans.compliance import as_of, findings, limits, reconciliation
from calibrant.plans.models.catalog import Lab
from calibrant.plans.models.milestones import get_canceled_orders
from calibrant.sources.schemas import (
    FLOORS,
    INSTRUMENTS,
    LEDGER,
    LIMITS,
    ORDERS,
    STATE_CHANGES,
)


def audit_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per certificate and rule that failed or could not be evaluated."""
    return findings.audit_findings(Lab.open(spark, data_dir).verdicts())


def compliance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's failure rate by calibration month, with a rolling three-month rate."""
    return findings.compliance_trend(Lab.open(spark, data_dir).audit_evidence())


def compliance_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by instrument model, with a subtotal per brand and a grand total."""
    return findings.compliance_by_instrument(Lab.open(spark, data_dir).verdicts())


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by their number of failing certificates, to prioritize notifications."""
    lab = Lab.open(spark, data_dir)
    return findings.customer_exposure(
        lab.audit_evidence(), lab["stg_customer_instruments"]
    )


def self_approval_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each calibrator also approved the order, and how often the audit rule flags it."""
    return findings.self_approval_by_user(
        Lab.open(spark, data_dir)["stg_order_state_changes"]
    )


def certificate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order id from certificates or orders: audited, in review, missing certificate, not due or orphan."""
    lab = Lab.open(spark, data_dir)
    canceled_orders = get_canceled_orders(lab["stg_order_state_changes"])
    return reconciliation.certificate_coverage(
        lab["stg_pdf__parsed"], lab["stg_orders"], canceled_orders
    )


def conflicting_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with multiple accepted certificates, with the latest one and the fields that differ."""
    return reconciliation.conflicting_certificates(
        Lab.open(spark, data_dir)["stg_pdf__parsed"]
    )


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause and size of serial number or date mismatches between certificates and the database."""
    lab = Lab.open(spark, data_dir)
    return reconciliation.mismatch_causes(
        lab["stg_pdf__parsed"], lab["stg_orders"], lab["stg_customer_instruments"]
    )


def relink_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an order, by serial number and date, for each certificate whose number matches no order."""
    lab = Lab.open(spark, data_dir)
    instruments = lab["stg_customer_instruments"]
    return reconciliation.relink_certificates(
        lab["stg_pdf__parsed"], lab["stg_orders"], instruments
    )


def misfiled_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find certificates that are audited under one order but match another by serial number and date."""
    lab = Lab.open(spark, data_dir)
    instruments = lab["stg_customer_instruments"]
    return reconciliation.misfiled_certificates(
        lab["stg_pdf__parsed"], lab["stg_orders"], instruments
    )


def limits_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the certificates that would pass the environmental limits under each procedure version."""
    lab = Lab.open(spark, data_dir)
    return limits.limits_by_version(
        lab["stg_pdf__parsed"], lab[LIMITS], lab.settings.procedure_version
    )


def check_floor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with missing or overlapping uncertainty floors, and count the certificates in each."""
    lab = Lab.open(spark, data_dir)
    return limits.check_floor_coverage(lab[FLOORS], lab["stg_pdf__parsed"])


def audit_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time audit totals per rule for each date on which orders were loaded."""
    lab = Lab.open(spark, data_dir)
    tables = [
        lab[name]
        for name in (LEDGER, ORDERS, STATE_CHANGES, INSTRUMENTS, LIMITS, FLOORS)
    ]
    return as_of.audit_as_of(*tables, lab.settings)
