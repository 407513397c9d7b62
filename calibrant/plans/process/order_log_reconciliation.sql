-- uses: stg_orders, int_orders_pivoted, stg_order_state_changes
WITH last_states AS (
    SELECT order_id, last(state_id ORDER BY changed_at, CAST(state_change_id AS BIGINT)) AS logged_state
    FROM stg_order_state_changes
    WHERE changed_at IS NOT NULL
    GROUP BY order_id
), compared AS (
    SELECT order_id,
        unnest(['entered', 'calibrated', 'approved', 'certified', 'last_state']) AS field_name,
        unnest([strftime(moment, '%Y-%m-%d') FOR moment IN [entered_at, calibrated_at, approved_at, certified_at]]
            || [last_state_id]) AS order_value,
        unnest([strftime(moment, '%Y-%m-%d') FOR moment IN [ts_entered, ts_calibrated, ts_approved, ts_uploaded]]
            || [logged_state]) AS log_value
    FROM stg_orders
    LEFT JOIN int_orders_pivoted USING (order_id)
    LEFT JOIN last_states USING (order_id)
)
SELECT * FROM compared WHERE order_value IS DISTINCT FROM log_value
