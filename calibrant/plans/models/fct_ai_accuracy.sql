-- uses: accepted_certificates
SELECT pdf_filename,
    true_serial_number, serial_number AS predicted_serial_number,
    (trim(lower(true_serial_number), ' ') = trim(lower(serial_number), ' ')) IS TRUE AS is_serial_match,
    true_temperature, nominal_temperature_c AS predicted_temperature,
    (abs(predicted_temperature - true_temperature) <= 0.1) IS TRUE AS is_temperature_match,
    true_humidity, nominal_humidity_pct AS predicted_humidity,
    (abs(predicted_humidity - true_humidity) <= 0.1) IS TRUE AS is_humidity_match
FROM golden_dataset
LEFT JOIN accepted_certificates USING (pdf_filename)
