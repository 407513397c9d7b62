-- uses: accepted_certificates, stg_orders, stg_customer_instruments
WITH calibrations AS (
    SELECT order_id AS candidate, CAST(calibrated_at AS DATE) AS calibrated_on, trim(lower(serial_number), ' ') AS serial
    FROM stg_orders
    JOIN stg_customer_instruments USING (instrument_id)
)
SELECT pdf_filename, order_id, any_value(candidate) AS likely_order_id, serial_number, calibration_date
FROM accepted_certificates
JOIN calibrations ON serial = trim(lower(serial_number), ' ') AND serial <> '' AND calibrated_on = calibration_date
GROUP BY ALL
HAVING count(*) = 1 AND ltrim(likely_order_id, '0') <> ltrim(order_id, '0')
