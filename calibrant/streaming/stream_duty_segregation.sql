-- uses: int_orders_pivoted
SELECT order_id, ts_calibrated, ts_approved, user_calibrated, user_approved,
    user_calibrated <> user_approved AS is_duty_segregation_compliant
FROM int_orders_pivoted
WHERE order_id IN (SELECT order_id FROM stg_order_state_changes WHERE state_id IN ('3', '8'))
