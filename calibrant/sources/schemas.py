"""Names and schemas of the laboratory's tables."""

ORDERS = "ordenes"
STATE_CHANGES = "cambios_estados_ordenes"
INSTRUMENTS = "instrumentos_clientes"
INSTRUMENT_MODELS = "modelos"
BRANDS = "marcas"

FILES = "certificate_files"
TEXTS = "certificate_texts"
LEDGER = "extraction_ledger"
TRIALS = "trial_responses"

LABELS = "golden_dataset"
LIMITS = "ambiental_limits"
FLOORS = "ambiental_u"

# Snapshot logs of the operational database. In a warehouse, a log keeps all of the source
# table's columns; these schemas list only the ones that the models require.
LOG_SCHEMAS = {
    ORDERS: """
        id bigint, id_instrumento_cliente bigint, remito_in bigint, remito_out bigint,
        id_ultimo_estado int, prioridad int, calibracion_in_situ string, created_at timestamp_ntz,
        fecha_ingreso timestamp_ntz, fecha_calibracion timestamp_ntz, fecha_aprobado timestamp_ntz,
        fecha_certificado timestamp_ntz, fecha_entrega timestamp_ntz, fechapactada date,
        _ingested_at timestamp_ntz""",
    STATE_CHANGES: """
        id bigint, id_orden bigint, id_estado int, id_usuario bigint, created_at timestamp_ntz,
        motivo string, notificado int, notificado_cc int, _ingested_at timestamp_ntz""",
    INSTRUMENTS: """
        id bigint, id_cliente bigint, id_modelo bigint, nro_serie string, id_interno_empresa string,
        _ingested_at timestamp_ntz""",
    INSTRUMENT_MODELS: """
        id bigint, id_marca bigint, id_tipo_instrumento bigint, nombre string, _ingested_at timestamp_ntz""",
    BRANDS: "id bigint, nombre string, _ingested_at timestamp_ntz",
}

DOCUMENT_SCHEMAS = {
    FILES: "file_path string, modified_at timestamp_ntz, size_bytes bigint, file_bytes binary",
    TEXTS: "pdf_filename string, file_date timestamp_ntz, raw_text string",
    LEDGER: """
        pdf_filename string, file_timestamp timestamp_ntz, is_truncated boolean,
        llm_raw_response string, _processed_at timestamp_ntz""",
    TRIALS: "pdf_filename string, model_name string, is_truncated boolean, llm_raw_response string",
}

# Manually maintained seed tables.
SEED_SCHEMAS = {
    LABELS: """
        pdf_filename string, true_order_id bigint, true_serial_number string,
        true_temperature double, true_humidity double""",
    LIMITS: """
        magnitude_id bigint, magnitude string, lower_limit double, upper_limit double,
        procedure_version string""",
    FLOORS: "valid_from date, valid_to date, min_temp_u double, min_hum_u double",
}

SCHEMAS = {**LOG_SCHEMAS, **DOCUMENT_SCHEMAS, **SEED_SCHEMAS}

# The warehouse ledger also stores each response's parsed JSON and the LLM that generated it.
LEDGER_EXTRA_COLUMNS = {"clean_json": "variant", "model_name": "string"}
STORED_LEDGER_SCHEMA = ", ".join(
    [DOCUMENT_SCHEMAS[LEDGER], *map(" ".join, LEDGER_EXTRA_COLUMNS.items())]
)
