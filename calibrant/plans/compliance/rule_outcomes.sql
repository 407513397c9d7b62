-- uses: judged_certificates
-- One row per accepted certificate and rule.
SELECT pdf_filename, rule_name, order_id, instrument_id, instrument_brand, instrument_model, calibration_date,
    CASE
        WHEN bool_or(flag = (rule_name = 'has_missing_entry_note')) THEN 'fail'
        WHEN bool_or(flag IS NULL) THEN 'unknown'
        ELSE 'pass'
    END AS outcome
FROM judged_certificates UNPIVOT INCLUDE NULLS (flag FOR rule_name IN (
    is_duty_segregation_compliant, has_missing_entry_note, is_date_synchronized, is_serial_synchronized,
    is_temp_within_limits, is_humidity_within_limits, is_temp_uncertainty_valid, is_hum_uncertainty_valid
))
GROUP BY pdf_filename, rule_name, order_id, instrument_id, instrument_brand, instrument_model, calibration_date
