-- uses: accepted_certificates, stg_orders
WITH readings AS (
    SELECT pdf_filename, date_trunc('month', calibration_date) AS month_start,
        unnest(['temperature', 'humidity']) AS magnitude,
        unnest([nominal_temperature_c, nominal_humidity_pct]) AS reading
    FROM accepted_certificates
    JOIN stg_orders USING (order_id)
    WHERE calibration_date IS NOT NULL AND NOT is_onsite_calibration
), centred AS (
    SELECT *, median(reading) OVER (PARTITION BY magnitude, month_start) AS month_median FROM readings
)
SELECT pdf_filename, magnitude, reading, month_median,
    0.6745 * (reading - month_median)
        / nullif(median(abs(reading - month_median)) OVER (PARTITION BY magnitude, month_start), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
