-- uses: int_orders_pivoted
SELECT order_id, ts_entered, stage, duration
FROM int_orders_pivoted UNPIVOT (duration FOR stage IN (COLUMNS('^days_')))
WHERE order_id IS NOT NULL
