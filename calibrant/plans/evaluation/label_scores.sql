-- uses: all_parsed_replies
-- One row per model, label row and field; one row with a null label_no per model and field if there are no labels.
SELECT model_label, label_no,
    unnest(['serial', 'temperature', 'humidity']) AS field_name,
    unnest([true_serial_number IS NOT NULL, true_temperature IS NOT NULL, true_humidity IS NOT NULL]) AS is_filled,
    unnest([
        trim(lower(true_serial_number), ' ') = trim(lower(serial_number), ' '),
        abs(true_temperature - nominal_temperature_c) <= 0.1,
        abs(true_humidity - nominal_humidity_pct) <= 0.1
    ]) IS TRUE AS is_match
FROM (SELECT 'ledger' AS model_label UNION SELECT model_label FROM all_parsed_replies)
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY labels) AS label_no FROM golden_dataset AS labels) ON true
LEFT JOIN (SELECT * FROM all_parsed_replies WHERE ai_status = 'OK') USING (model_label, pdf_filename)
