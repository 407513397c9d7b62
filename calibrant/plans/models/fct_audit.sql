-- uses: judged_certificates
SELECT order_id, pdf_filename, instrument_brand, instrument_model,
    is_duty_segregation_compliant, has_missing_entry_note, is_date_synchronized, is_serial_synchronized,
    is_temp_within_limits, is_humidity_within_limits, is_temp_uncertainty_valid, is_hum_uncertainty_valid
FROM judged_certificates
