"""Catalog of data models, with their dependencies, warehouse layers and materializations."""

import hashlib
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from calibrant.plans.models import accuracy, audit, certificates, milestones, records
from calibrant.plans.models.settings import (
    SETTINGS_ADDRESS,
    AuditSettings,
    load_settings,
)
from calibrant.sources.schemas import (
    BRANDS,
    FLOORS,
    INSTRUMENT_MODELS,
    INSTRUMENTS,
    LABELS,
    LEDGER,
    LIMITS,
    LOG_SCHEMAS,
    ORDERS,
    STATE_CHANGES,
    TEXTS,
)
from calibrant.sources.warehouse import (
    ANALYTICS,
    CURRENT,
    INTERMEDIATE,
    LEDGER_MODEL,
    STAGING,
    Address,
    Sources,
    Warehouse,
    open_sources,
    source_address,
)

VIEW = "view"
TABLE = "table"
INCREMENTAL = "incremental"


class Model(NamedTuple):
    """A data model. ``define`` takes the ``inputs`` in order, or is None for the ledger (written by the extraction job)."""

    layer: str
    stored_as: str
    define: Callable[..., DataFrame] | None
    inputs: tuple[str, ...]


def build_model_catalog(settings: AuditSettings = AuditSettings()) -> dict[str, Model]:
    """Return the eleven models keyed by name, in dependency order."""
    id_format, version = settings
    return {
        "stg_brands": Model(STAGING, VIEW, records.stg_brands, (BRANDS,)),
        "stg_models": Model(STAGING, VIEW, records.stg_models, (INSTRUMENT_MODELS,)),
        "stg_customer_instruments": Model(
            STAGING, VIEW, records.stg_customer_instruments, (INSTRUMENTS,)
        ),
        "stg_orders": Model(STAGING, VIEW, records.stg_orders, (ORDERS,)),
        "stg_order_state_changes": Model(
            STAGING, VIEW, records.stg_order_state_changes, (STATE_CHANGES,)
        ),
        LEDGER_MODEL: Model(STAGING, INCREMENTAL, None, (TEXTS,)),
        "stg_pdf__parsed": Model(
            STAGING,
            VIEW,
            partial(certificates.stg_pdf__parsed, id_format=id_format),
            (LEDGER_MODEL,),
        ),
        "int_orders_pivoted": Model(
            INTERMEDIATE,
            TABLE,
            milestones.int_orders_pivoted,
            ("stg_order_state_changes",),
        ),
        "dim_instruments": Model(
            ANALYTICS,
            VIEW,
            records.dim_instruments,
            ("stg_customer_instruments", "stg_models", "stg_brands"),
        ),
        "fct_audit": Model(
            ANALYTICS,
            TABLE,
            partial(audit.fct_audit, version=version),
            (
                "stg_pdf__parsed",
                "stg_orders",
                "dim_instruments",
                "int_orders_pivoted",
                LIMITS,
                FLOORS,
            ),
        ),
        "fct_ai_accuracy": Model(
            ANALYTICS, TABLE, accuracy.fct_ai_accuracy, (LABELS, "stg_pdf__parsed")
        ),
    }


MODELS = build_model_catalog()


def address_of(name: str) -> Address:
    """Resolve a model input to its address. Snapshot logs resolve to their current rows, which is all models need."""
    if name in LOG_SCHEMAS:
        return CURRENT, name
    return (MODELS[name].layer, name) if name in MODELS else source_address(name)


def compute_inputs_digest(warehouse: Warehouse, name: str) -> str | None:
    """Hash the settings and all writes upstream of a model. Return None if any input is stored externally."""

    def get_upstream_sources(table_name: str) -> set[Address]:
        if table_name == LEDGER_MODEL:
            return {address_of(table_name)}
        return (
            set().union(*map(get_upstream_sources, MODELS[table_name].inputs))
            if table_name in MODELS
            else {source_address(table_name)}
        )

    states = [
        warehouse.state_of(*address)
        for address in sorted({SETTINGS_ADDRESS, *get_upstream_sources(name)})
    ]
    return (
        None
        if None in states
        else hashlib.sha256(repr(states).encode()).hexdigest()[:16]
    )


def publish_model(warehouse: Warehouse, name: str, model: Model) -> DataFrame:
    """Publish a model as a view or overwrite its table. Its inputs must already exist in the warehouse."""
    input_addresses = [address_of(input_name) for input_name in model.inputs]
    if model.stored_as == VIEW:
        return warehouse.publish_view(model.layer, name, model.define, input_addresses)
    digest = compute_inputs_digest(warehouse, name) if name in MODELS else None
    df = model.define(*(warehouse.read_table(*address) for address in input_addresses))
    return warehouse.table(model.layer, name).replace(df, digest)


class Lab:
    """Provides source tables and models by name, using the sources' settings unless overridden.

    A warehouse supplies its merged current rows and any materialized models whose inputs have not
    changed since they were built. Everything else is derived lazily, so a report is a single query plan.
    """

    def __init__(self, sources: Sources, settings: AuditSettings | None = None):
        self.sources = sources
        self.settings = settings or load_settings(sources)
        self._models = build_model_catalog(self.settings)
        self._known: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: AuditSettings | None = None
    ) -> "Lab":
        return cls(open_sources(spark, data_dir), settings)

    def __getitem__(self, name: str) -> DataFrame:
        name = LEDGER if name == LEDGER_MODEL else name
        if name not in self._known:
            self._known[name] = (
                self._model(name) if name in self._models else self.sources[name]
            )
        return self._known[name]

    def logs(self) -> dict[str, DataFrame]:
        """Return the five snapshot logs keyed by name."""
        return {name: self[name] for name in LOG_SCHEMAS}

    def current(self, log_name: str, keep_stamps: bool = False) -> DataFrame:
        """Return the smallest available subset of a log that gives the same ``get_current_rows`` result."""
        return (
            self.sources.current(log_name, keep_stamps)
            if isinstance(self.sources, Warehouse)
            else self[log_name]
        )

    def order_records(self) -> DataFrame:
        """Return the denormalized order records used by the audit."""
        if self._is_up_to_date("int_orders_pivoted"):
            sign_offs = self["int_orders_pivoted"]
        else:
            sign_offs = milestones.get_sign_offs(self["stg_order_state_changes"])
        return audit.order_records(
            self["stg_orders"], self["dim_instruments"], sign_offs
        )

    def audit_evidence(self) -> DataFrame:
        """Return the audit rows with all rule inputs and results."""
        parsed = self["stg_pdf__parsed"]
        version = self.settings.procedure_version
        return audit.audit_evidence(
            parsed, self.order_records(), self[LIMITS], self[FLOORS], version
        )

    def audit_of(
        self, parsed: DataFrame, order_records: DataFrame | None = None
    ) -> DataFrame:
        """Compute the ``fct_audit`` rows for the given parsed certificates."""
        resolved_records = (
            self.order_records() if order_records is None else order_records
        )
        version = self.settings.procedure_version
        return audit.select_audit_columns(
            audit.audit_evidence(
                parsed, resolved_records, self[LIMITS], self[FLOORS], version
            )
        )

    def verdicts(self) -> DataFrame:
        """Read ``fct_audit`` if it is up to date, otherwise recompute it, skipping milestones that no rule uses."""
        return (
            self["fct_audit"]
            if self._is_up_to_date("fct_audit")
            else self.audit_of(self["stg_pdf__parsed"])
        )

    def _model(self, name: str) -> DataFrame:
        if self._is_up_to_date(name):
            return self.sources.table(*address_of(name)).read()
        model = self._models[name]
        return model.define(
            *(
                (
                    self.current(input_name)
                    if input_name in LOG_SCHEMAS
                    else self[input_name]
                )
                for input_name in model.inputs
            )
        )

    def _is_up_to_date(self, name: str) -> bool:
        if not isinstance(self.sources, Warehouse) or MODELS[name].stored_as != TABLE:
            return False
        stored_digest = next(
            (
                write.tag
                for write in reversed(self.sources.table(*address_of(name)).writes())
            ),
            None,
        )
        if stored_digest is None or self.settings != load_settings(self.sources):
            return False
        return stored_digest == compute_inputs_digest(self.sources, name)
