-- uses: all_reply_fields
-- The typed fields and status of every reply, from the ledger and from the trials.
WITH read AS (
    SELECT *,
        if(regexp_full_match(raw_certificate_id, '[0-9]{4,}/[0-9]{2}'), raw_certificate_id, NULL) AS certificate_id,
        [
            if(regexp_full_match(said, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *'),
               TRY_CAST(replace(said, ',', '.') AS DOUBLE), NULL)
            FOR said IN [raw_temperature, raw_temp_u, raw_humidity, raw_hum_u]
        ] AS numbers,
        [if(isfinite(number), number, NULL) FOR number IN numbers] AS readings
    FROM all_reply_fields
)
SELECT * EXCLUDE (numbers, readings),
    string_split(certificate_id, '/')[1] AS order_id,
    if(regexp_full_match(raw_date, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *') AND NOT contains(raw_date, '/0000'),
       CAST(try_strptime(trim(raw_date), '%d/%m/%Y') AS DATE), NULL) AS calibration_date,
    readings[1] AS nominal_temperature_c, readings[2] AS temperature_uncertainty_c,
    readings[3] AS nominal_humidity_pct, readings[4] AS humidity_uncertainty_pct,
    CASE
        WHEN certificate_id IS NOT NULL THEN if(is_truncated, 'WARN_TRUNCATED', 'OK')
        WHEN raw_certificate_id IS NOT NULL THEN 'ERR_INVALID_FORMAT'
        ELSE if(has_json, 'ERR_MISSING_ID', 'ERR_JSON_NULL')
    END AS ai_status
FROM read
