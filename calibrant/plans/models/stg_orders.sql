SELECT DISTINCT ON (id)
    CAST(id AS VARCHAR) AS order_id,
    CAST(id_instrumento_cliente AS VARCHAR) AS instrument_id,
    CAST(remito_in AS VARCHAR) AS entry_note_id,
    CAST(remito_out AS VARCHAR) AS delivery_note_id,
    CAST(id_ultimo_estado AS VARCHAR) AS last_state_id,
    if(prioridad = 1, 'High', if(prioridad = 2, 'Urgent', 'Normal')) AS priority_level,
    trim(lower(calibracion_in_situ), ' ') IS NOT DISTINCT FROM 'si' AS is_onsite_calibration,
    created_at,
    fecha_ingreso AS entered_at,
    fecha_calibracion AS calibrated_at,
    fecha_aprobado AS approved_at,
    fecha_certificado AS certified_at,
    fecha_entrega AS delivered_at,
    fechapactada AS promised_date
FROM ordenes
ORDER BY id, _ingested_at DESC
