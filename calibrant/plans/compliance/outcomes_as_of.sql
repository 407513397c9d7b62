-- uses: all_parsed_replies, rule_outcomes
-- One row per load day, certificate accepted by then, and rule. Four rules do not depend on the database.
WITH days AS (
    SELECT DISTINCT CAST(_ingested_at AS DATE) AS as_of_date FROM ordenes
), known_orders AS (
    SELECT DISTINCT ON (as_of_date, id) *, CAST(id AS VARCHAR) AS order_id
    FROM days JOIN ordenes ON CAST(_ingested_at AS DATE) <= as_of_date
    ORDER BY _ingested_at DESC
), known_instruments AS (
    SELECT DISTINCT ON (as_of_date, id) as_of_date, id AS id_instrumento_cliente, if(id_cliente <> 124, nro_serie, NULL) AS serial
    FROM days JOIN instrumentos_clientes ON CAST(_ingested_at AS DATE) <= as_of_date
    ORDER BY _ingested_at DESC
), known_events AS (
    SELECT DISTINCT ON (as_of_date, id) *
    FROM days JOIN cambios_estados_ordenes ON CAST(_ingested_at AS DATE) <= as_of_date
    ORDER BY _ingested_at DESC
), people AS (
    SELECT as_of_date, CAST(id_orden AS VARCHAR) AS order_id,
        first(id_usuario ORDER BY created_at NULLS LAST, id) FILTER (id_estado = 3) AS calibrator,
        last(id_usuario ORDER BY created_at NULLS LAST, id) FILTER (id_estado = 8) AS approver
    FROM known_events
    GROUP BY ALL
), judged AS (
    SELECT as_of_date, pdf_filename, MAP {
        'is_duty_segregation_compliant': CASE calibrator = approver WHEN true THEN 'fail' WHEN false THEN 'pass' ELSE 'unknown' END,
        'has_missing_entry_note':
            if(id IS NOT NULL AND remito_in IS NULL AND trim(lower(calibracion_in_situ), ' ') IS DISTINCT FROM 'si', 'fail', 'pass'),
        'is_date_synchronized': if(calibration_date = CAST(fecha_calibracion AS DATE), 'pass', 'fail'),
        'is_serial_synchronized': if(trim(lower(serial_number), ' ') = trim(lower(serial), ' '), 'pass', 'fail')
    } AS outcome_then
    FROM days
    JOIN all_parsed_replies ON model_label = 'ledger' AND ai_status = 'OK' AND CAST(_processed_at AS DATE) <= as_of_date
    LEFT JOIN known_orders USING (as_of_date, order_id)
    LEFT JOIN known_instruments USING (as_of_date, id_instrumento_cliente)
    LEFT JOIN people USING (as_of_date, order_id)
)
SELECT as_of_date, pdf_filename, rule_name, order_id, coalesce(outcome_then[rule_name], outcome) AS outcome
FROM judged
JOIN rule_outcomes USING (pdf_filename)
