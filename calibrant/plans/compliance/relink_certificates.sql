-- uses: stg_pdf__parsed, stg_orders, stg_customer_instruments
WITH calibrations AS (
    SELECT order_id AS candidate, CAST(calibrated_at AS DATE) AS calibrated_on, trim(lower(serial_number), ' ') AS serial
    FROM stg_orders
    JOIN stg_customer_instruments USING (instrument_id)
    WHERE calibrated_at IS NOT NULL AND serial <> ''
)
SELECT pdf_filename, ai_status,
    count(candidate) AS candidates,
    first(candidate ORDER BY abs(calibrated_on - calibration_date), CAST(candidate AS BIGINT)) AS proposed_order_id,
    CAST(min(abs(calibrated_on - calibration_date)) AS INTEGER) AS days_apart
FROM stg_pdf__parsed
ANTI JOIN stg_orders USING (order_id)
LEFT JOIN calibrations ON serial = trim(lower(serial_number), ' ') AND calibration_date IS NOT NULL
GROUP BY pdf_filename, ai_status
