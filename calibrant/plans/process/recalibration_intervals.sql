-- uses: stg_orders
SELECT order_id, instrument_id, calibrated_at,
    row_number() OVER calibrations AS calibration_no,
    lag(order_id) OVER calibrations AS previous_order_id,
    CAST(date_diff('day', lag(calibrated_at) OVER calibrations, calibrated_at) AS INTEGER) AS days_since_previous,
    lead(order_id) OVER calibrations IS NULL AS is_latest
FROM stg_orders
WHERE instrument_id IS NOT NULL AND calibrated_at IS NOT NULL
WINDOW calibrations AS (PARTITION BY instrument_id ORDER BY calibrated_at, CAST(order_id AS BIGINT))
