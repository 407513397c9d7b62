-- uses: all_parsed_replies
SELECT CAST(date_trunc('month', _processed_at) AS DATE) AS month_start,
    count(*) AS file_count,
    count(*) FILTER (ai_status = 'OK') AS ok,
    count(*) FILTER (ai_status = 'WARN_TRUNCATED') AS warn_truncated,
    count(*) FILTER (ai_status = 'ERR_JSON_NULL') AS err_json_null,
    count(*) FILTER (ai_status = 'ERR_MISSING_ID') AS err_missing_id,
    count(*) FILTER (ai_status = 'ERR_INVALID_FORMAT') AS err_invalid_format,
    count(*) FILTER (ai_status = 'OK' AND (
        serial_number IS NULL OR calibration_date IS NULL OR nominal_temperature_c IS NULL
        OR temperature_uncertainty_c IS NULL OR nominal_humidity_pct IS NULL OR humidity_uncertainty_pct IS NULL
    )) AS ok_incomplete,
    avg(floor(epoch(_processed_at)) - floor(epoch(file_timestamp))) / 3600 AS mean_wait_hours
FROM all_parsed_replies
WHERE model_label = 'ledger'
GROUP BY month_start
