"""Settings that determine audit verdicts, persisted in the warehouse so that its jobs and reports stay consistent."""

from typing import NamedTuple

from pyspark.sql import functions as F

from calibrant.operators.shaping import single_row_df
from calibrant.plans.models.audit import PROCEDURE_VERSION
from calibrant.plans.models.certificates import CERTIFICATE_ID_PATTERN
from calibrant.sources.warehouse import SEEDS, Sources, Warehouse

SETTINGS_ADDRESS = (SEEDS, "audit_settings")


class AuditSettings(NamedTuple):
    """The regex for a valid certificate id (group 1 captures the order id) and the active procedure version."""

    id_format: str = CERTIFICATE_ID_PATTERN
    procedure_version: str = PROCEDURE_VERSION


def load_settings(sources: Sources) -> AuditSettings:
    """Load a warehouse's settings, falling back to those of its initial sources.

    Sources that are not a warehouse use the defaults.
    """
    if not isinstance(sources, Warehouse):
        return AuditSettings()
    table = sources.table(*SETTINGS_ADDRESS)
    return (
        AuditSettings(**table.read().first().asDict())
        if table.exists()
        else load_settings(sources.initial)
    )


def update_settings(
    target: Warehouse,
    id_format: str | None = None,
    procedure_version: str | None = None,
) -> None:
    """Persist the given settings, leaving the others unchanged."""
    old = load_settings(target)
    new = AuditSettings(
        id_format or old.id_format, procedure_version or old.procedure_version
    )
    if new != old:
        target.replace_table(
            *SETTINGS_ADDRESS,
            single_row_df(target.spark).select(*map(F.lit, new)).toDF(*new._fields)
        )
