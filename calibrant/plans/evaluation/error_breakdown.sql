-- uses: fct_ai_accuracy, stg_pdf__parsed
WITH missed AS (
    SELECT *,
        true_serial_number IS NOT NULL AND NOT is_serial_match AS serial,
        true_temperature IS NOT NULL AND NOT is_temperature_match AS temperature,
        true_humidity IS NOT NULL AND NOT is_humidity_match AS humidity
    FROM fct_ai_accuracy
)
SELECT
    CASE
        WHEN NOT (serial OR temperature OR humidity) THEN 'correct'
        WHEN predicted_serial_number IS NULL AND predicted_temperature IS NULL AND predicted_humidity IS NULL THEN 'total_failure'
        WHEN serial AND predicted_serial_number IS NOT NULL
            OR temperature AND predicted_temperature IS NOT NULL
            OR humidity AND predicted_humidity IS NOT NULL THEN 'wrong_value'
        ELSE 'partial_failure'
    END AS error_class,
    coalesce(ai_status, 'NOT_EXTRACTED') AS ai_status,
    count(*) AS label_rows,
    count(*) / (SELECT count(*) FROM golden_dataset) AS share
FROM missed
LEFT JOIN stg_pdf__parsed USING (pdf_filename)
GROUP BY 1, 2
