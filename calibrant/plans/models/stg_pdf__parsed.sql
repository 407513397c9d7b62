-- uses: all_parsed_replies
SELECT pdf_filename, file_timestamp, is_truncated, certificate_id, order_id, serial_number, calibration_date,
    nominal_temperature_c, temperature_uncertainty_c, nominal_humidity_pct, humidity_uncertainty_pct, ai_status
FROM all_parsed_replies
WHERE model_label = 'ledger'
