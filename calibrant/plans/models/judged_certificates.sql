-- uses: accepted_certificates, stg_orders, dim_instruments, int_orders_pivoted, limits_in_force
SELECT *,
    user_calibrated <> user_approved AS is_duty_segregation_compliant,
    is_onsite_calibration IS FALSE AND entry_note_id IS NULL AS has_missing_entry_note,
    (calibration_date = CAST(calibrated_at AS DATE)) IS TRUE AS is_date_synchronized,
    (trim(lower(serial_number), ' ') = trim(lower(registered_serial_number), ' ')) IS TRUE AS is_serial_synchronized,
    (nominal_temperature_c BETWEEN temperature_lower AND temperature_upper) IS TRUE AS is_temp_within_limits,
    (nominal_humidity_pct BETWEEN humidity_lower AND humidity_upper) IS TRUE AS is_humidity_within_limits,
    if(temperature_uncertainty_c IS NULL, false, temperature_uncertainty_c >= min_temp_u) AS is_temp_uncertainty_valid,
    if(humidity_uncertainty_pct IS NULL, false, humidity_uncertainty_pct >= min_hum_u) AS is_hum_uncertainty_valid
FROM accepted_certificates
LEFT JOIN stg_orders USING (order_id)
LEFT JOIN int_orders_pivoted USING (order_id)
LEFT JOIN (SELECT * RENAME (serial_number AS registered_serial_number) FROM dim_instruments) USING (instrument_id)
LEFT JOIN ambiental_u ON calibration_date BETWEEN valid_from AND valid_to
LEFT JOIN limits_in_force ON true
