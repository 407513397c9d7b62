-- uses: judged_certificates
SELECT order_id, pdf_filename, instrument_brand, instrument_model,
    user_calibrated, user_approved, is_duty_segregation_compliant,
    entry_note_id, is_onsite_calibration, has_missing_entry_note,
    calibration_date, calibrated_at, is_date_synchronized,
    serial_number, registered_serial_number, is_serial_synchronized,
    nominal_temperature_c, temperature_lower, temperature_upper, is_temp_within_limits,
    nominal_humidity_pct, humidity_lower, humidity_upper, is_humidity_within_limits,
    temperature_uncertainty_c, min_temp_u, is_temp_uncertainty_valid,
    humidity_uncertainty_pct, min_hum_u, is_hum_uncertainty_valid
FROM judged_certificates
