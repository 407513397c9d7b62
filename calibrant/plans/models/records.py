"""Current-state models of the operational database, built from its snapshot logs with typed, English-named columns.

Logs are deduplicated to the latest row per id, so records deleted at the source are retained. Ids are
cast to strings because they are compared with the values printed on certificates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.functions.text import decode, flag_to_boolean, text_to_boolean
from calibrant.operators.joins import lookup_join
from calibrant.operators.shaping import exclude_values, rename_and_cast
from calibrant.operators.snapshots import get_current_rows

# Order priority codes; any other code maps to normal priority.
PRIORITY_LEVELS = {1: "High", 2: "Urgent"}
NORMAL_PRIORITY = "Normal"
# The customer id under which the laboratory registers its own instruments.
INTERNAL_CUSTOMER_ID = "124"


def stg_brands(log: DataFrame) -> DataFrame:
    """Return one row per brand id. Brands are not deduplicated by name."""
    return rename_and_cast(
        get_current_rows(log),
        {"brand_id": ("id", "string"), "instrument_brand": F.col("nombre")},
    )


def stg_models(log: DataFrame) -> DataFrame:
    """Return one row per instrument model. The brand foreign key is not enforced."""
    return rename_and_cast(
        get_current_rows(log),
        {
            "model_id": ("id", "string"),
            "brand_id": ("id_marca", "string"),
            "instrument_type_id": ("id_tipo_instrumento", "string"),
            "instrument_model": F.col("nombre"),
        },
    )


def stg_customer_instruments(log: DataFrame) -> DataFrame:
    """Return one row per registered instrument, for all customers. Serial numbers are not normalized."""
    return stage_instruments(get_current_rows(log))


def stg_orders(log: DataFrame) -> DataFrame:
    """Return one row per work order."""
    return stage_orders(get_current_rows(log))


def stg_order_state_changes(log: DataFrame) -> DataFrame:
    """Return one row per event id. Otherwise identical events with different ids are not deduplicated."""
    return stage_state_changes(get_current_rows(log))


def stage_instruments(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert raw instrument rows to the staging schema, followed by ``passthrough_columns``."""
    return rename_and_cast(
        raw,
        {
            "instrument_id": ("id", "string"),
            "customer_id": ("id_cliente", "string"),
            "model_id": ("id_modelo", "string"),
            "serial_number": ("nro_serie", "string"),
            "internal_id": ("id_interno_empresa", "string"),
            **{name: F.col(name) for name in passthrough_columns},
        },
    )


def stage_orders(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert raw order rows to the staging schema, followed by ``passthrough_columns``.

    Input timestamps may be strings.
    """
    return rename_and_cast(
        raw,
        {
            "order_id": ("id", "string"),
            "instrument_id": ("id_instrumento_cliente", "string"),
            "entry_note_id": ("remito_in", "string"),
            "delivery_note_id": ("remito_out", "string"),
            "last_state_id": ("id_ultimo_estado", "string"),
            "priority_level": decode(
                F.col("prioridad"), PRIORITY_LEVELS, NORMAL_PRIORITY
            ),
            "is_onsite_calibration": text_to_boolean(F.col("calibracion_in_situ")),
            "created_at": ("created_at", "timestamp_ntz"),
            "entered_at": ("fecha_ingreso", "timestamp_ntz"),
            "calibrated_at": ("fecha_calibracion", "timestamp_ntz"),
            "approved_at": ("fecha_aprobado", "timestamp_ntz"),
            "certified_at": ("fecha_certificado", "timestamp_ntz"),
            "delivered_at": ("fecha_entrega", "timestamp_ntz"),
            "promised_date": ("fechapactada", "date"),
            **{name: F.col(name) for name in passthrough_columns},
        },
    )


def stage_state_changes(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert raw event rows to the staging schema, followed by ``passthrough_columns``.

    Input timestamps may be strings.
    """
    return rename_and_cast(
        raw,
        {
            "state_change_id": ("id", "string"),
            "order_id": ("id_orden", "string"),
            "state_id": ("id_estado", "string"),
            "user_id": ("id_usuario", "string"),
            "changed_at": ("created_at", "timestamp_ntz"),
            "change_reason": F.col("motivo"),
            "is_pickup_notified": flag_to_boolean(F.col("notificado")),
            "is_certificate_notified": flag_to_boolean(F.col("notificado_cc")),
            **{name: F.col(name) for name in passthrough_columns},
        },
    )


def filter_audited_instruments(instruments: DataFrame) -> DataFrame:
    """Keep instruments with a non-null, external customer id. The laboratory's own instruments are not audited."""
    return exclude_values(instruments, "customer_id", [INTERNAL_CUSTOMER_ID])


def flatten_hierarchy(
    instruments: DataFrame, models: DataFrame, brands: DataFrame
) -> DataFrame:
    """Left join instruments to their model and brand; unmatched foreign keys produce nulls."""
    return lookup_join(lookup_join(instruments, models, "model_id"), brands, "brand_id")


def dim_instruments(
    instruments: DataFrame, models: DataFrame, brands: DataFrame
) -> DataFrame:
    """Return one row per audited instrument, with its model and brand names."""
    enriched = flatten_hierarchy(
        filter_audited_instruments(instruments), models, brands
    )
    return enriched.select(
        "instrument_id", "serial_number", "instrument_brand", "instrument_model"
    )
