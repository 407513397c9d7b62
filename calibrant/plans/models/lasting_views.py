"""Spark SQL definitions of the seven views over the published tables, since a catalog stores views only as SQL text.

Each view returns the same rows as the DataFrame model of the same name and shares its constants.
"""

from pyspark.sql.types import StructType

from calibrant.functions import replies
from calibrant.functions.numbers import DECIMAL_PATTERN
from calibrant.functions.times import DAY_MONTH_YEAR_PATTERN
from calibrant.operators.snapshots import INGESTED_AT_COLUMN
from calibrant.plans.models.certificates import ID_KEYS, MEASUREMENTS
from calibrant.plans.models.records import (
    NORMAL_PRIORITY,
    INTERNAL_CUSTOMER_ID,
    PRIORITY_LEVELS,
)
from calibrant.plans.models.settings import load_settings
from calibrant.sources.names import literal
from calibrant.sources.schemas import (
    BRANDS,
    INSTRUMENT_MODELS,
    INSTRUMENTS,
    LOG_SCHEMAS,
    ORDERS,
    STATE_CHANGES,
)
from calibrant.sources.tables import WRITE_JOB_ID_PATTERN, UnmergedLoads
from calibrant.sources.warehouse import Warehouse, catalog_name, source_address


def _current(warehouse: Warehouse, log_name: str) -> str:
    recency_rank = (
        f"row_number() OVER (PARTITION BY id ORDER BY {INGESTED_AT_COLUMN} DESC)"
    )
    return f"(SELECT *, {recency_rank} AS _rank FROM {_candidate_rows_sql(warehouse, log_name)}) WHERE _rank = 1"


def _candidate_rows_sql(warehouse: Warehouse, log_name: str) -> str:
    """Return SQL for the merged rows plus any later loads, or for the full log if the merged table is unusable."""
    log_table = catalog_name(source_address(log_name))
    merged_table = warehouse.merged(log_name)
    merged_job_ids = UnmergedLoads(warehouse.log(log_name), merged_table).merged_jobs()
    if not merged_job_ids:
        return log_table
    columns = ", ".join(StructType.fromDDL(LOG_SCHEMAS[log_name]).names)
    merged_path = merged_table.plain_location().replace("`", "``")
    # Filtering on the file name lets Spark prune files without opening them.
    # Filtering on the ingestion timestamp would miss backdated loads.
    job_id_expr = f"regexp_extract(_metadata.file_name, {literal(WRITE_JOB_ID_PATTERN.pattern)}, 0)"
    return f"""(
        SELECT {columns} FROM parquet.`{merged_path}`
        UNION ALL
        SELECT {columns} FROM {log_table} WHERE {job_id_expr} NOT IN ({", ".join(map(literal, merged_job_ids))}))"""


def _full_match_literal(pattern: str) -> str:
    return literal(rf"\A(?:{pattern})\z")


def _measurement_sql(key: str) -> str:
    text = f"texts[{literal(key)}]"
    number = f"try_cast(replace({text}, ',', '.') AS double)"
    return f"CASE WHEN {text} RLIKE {_full_match_literal(DECIMAL_PATTERN)} AND abs({number}) < double('inf') THEN {number} END"


STG_BRANDS = "SELECT string(id) AS brand_id, nombre AS instrument_brand"

STG_MODELS = """
    SELECT string(id) AS model_id, string(id_marca) AS brand_id,
        string(id_tipo_instrumento) AS instrument_type_id, nombre AS instrument_model"""

STG_CUSTOMER_INSTRUMENTS = """
    SELECT string(id) AS instrument_id, string(id_cliente) AS customer_id, string(id_modelo) AS model_id,
        string(nro_serie) AS serial_number, string(id_interno_empresa) AS internal_id"""

PRIORITY_CASES = " ".join(
    f"WHEN {code} THEN {literal(level)}" for code, level in PRIORITY_LEVELS.items()
)
STG_ORDERS = f"""
    SELECT string(id) AS order_id, string(id_instrumento_cliente) AS instrument_id,
        string(remito_in) AS entry_note_id, string(remito_out) AS delivery_note_id,
        string(id_ultimo_estado) AS last_state_id,
        CASE prioridad {PRIORITY_CASES} ELSE {literal(NORMAL_PRIORITY)} END AS priority_level,
        trim(lower(calibracion_in_situ)) <=> 'si' AS is_onsite_calibration,
        created_at::timestamp_ntz AS created_at, fecha_ingreso::timestamp_ntz AS entered_at,
        fecha_calibracion::timestamp_ntz AS calibrated_at, fecha_aprobado::timestamp_ntz AS approved_at,
        fecha_certificado::timestamp_ntz AS certified_at, fecha_entrega::timestamp_ntz AS delivered_at,
        fechapactada::date AS promised_date"""

STG_ORDER_STATE_CHANGES = """
    SELECT string(id) AS state_change_id, string(id_orden) AS order_id, string(id_estado) AS state_id,
        string(id_usuario) AS user_id, created_at::timestamp_ntz AS changed_at, motivo AS change_reason,
        bigint(notificado) = 1 AS is_pickup_notified, bigint(notificado_cc) = 1 AS is_certificate_notified"""

# Maps each log to its staging view name and the SELECT clause applied to its latest rows.
LOG_VIEWS = {
    BRANDS: ("stg_brands", STG_BRANDS),
    INSTRUMENT_MODELS: ("stg_models", STG_MODELS),
    INSTRUMENTS: ("stg_customer_instruments", STG_CUSTOMER_INSTRUMENTS),
    ORDERS: ("stg_orders", STG_ORDERS),
    STATE_CHANGES: ("stg_order_state_changes", STG_ORDER_STATE_CHANGES),
}

DIM_INSTRUMENTS = f"""
    SELECT instrument_id, serial_number, instrument_brand, instrument_model
    FROM staging.stg_customer_instruments AS instrument
    LEFT JOIN staging.stg_models AS model ON instrument.model_id <=> model.model_id
    LEFT JOIN staging.stg_brands AS brand ON model.brand_id <=> brand.brand_id
    WHERE customer_id != {literal(INTERNAL_CUSTOMER_ID)}"""

# explode() blocks predicate pushdown, so a filter on the status does not duplicate the JSON parsing.
REPLY_TEXTS = f"""
    SELECT pdf_filename, file_timestamp, is_truncated,
        explode(array(transform_values(try_variant_get(clean_json, '$', 'map<string, string>'), (key, text) ->
            CASE WHEN (endswith(text, '.0') OR contains(text, 'E') AND contains(text, '.'))
                AND schema_of_variant(try_variant_get(clean_json, '$', 'map<string, variant>')[key]) = 'DOUBLE'
            THEN format_number(try_cast(text AS double), {literal(replies.PLAIN_DECIMAL_FORMAT)}) ELSE text END
        ))) AS texts
    FROM staging.stg_pdf__extracted"""


def _parsed_replies_sql(id_format: str) -> str:
    is_valid = f"raw_id RLIKE {_full_match_literal(id_format)}"
    id_candidates = ", ".join(f"texts[{literal(key)}]" for key in ID_KEYS)
    measurements = ", ".join(
        f"{_measurement_sql(key)} AS {name}" for name, key in MEASUREMENTS.items()
    )
    return f"""
        SELECT pdf_filename, file_timestamp, is_truncated,
            CASE WHEN {is_valid} THEN raw_id END AS certificate_id,
            CASE WHEN {is_valid} THEN regexp_extract(raw_id, {_full_match_literal(id_format)}, 1) END AS order_id,
            texts['serial_number'] AS serial_number,
            CASE WHEN raw_date RLIKE {_full_match_literal(DAY_MONTH_YEAR_PATTERN)}
                THEN try_cast(regexp_replace(raw_date, {literal(DAY_MONTH_YEAR_PATTERN)}, '$3-$2-$1') AS date)
            END AS calibration_date,
            {measurements},
            CASE WHEN texts IS NULL THEN {literal(replies.ERR_JSON_NULL)}
                WHEN raw_id IS NULL THEN {literal(replies.ERR_MISSING_ID)}
                WHEN NOT {is_valid} THEN {literal(replies.ERR_INVALID_FORMAT)}
                WHEN is_truncated THEN {literal(replies.WARN_TRUNCATED)}
                ELSE {literal(replies.OK)}
            END AS ai_status
        FROM (SELECT *, coalesce({id_candidates}) AS raw_id, texts['calibration_date'] AS raw_date FROM ({REPLY_TEXTS}))"""


def build_log_view_definition(warehouse: Warehouse, log_name: str) -> tuple[str, str]:
    """Return the name and SQL query of a log's staging view."""
    view_name, select_clause = LOG_VIEWS[log_name]
    return view_name, f"{select_clause} FROM {_current(warehouse, log_name)}"


def build_view_definitions(warehouse: Warehouse) -> dict[str, str]:
    """Return a mapping of view name to SQL query, in dependency order."""
    return {
        **dict(
            build_log_view_definition(warehouse, log_name) for log_name in LOG_VIEWS
        ),
        "stg_pdf__parsed": _parsed_replies_sql(load_settings(warehouse).id_format),
        "dim_instruments": DIM_INSTRUMENTS,
    }
