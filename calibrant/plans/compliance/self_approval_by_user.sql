-- uses: stg_order_state_changes, int_orders_pivoted
WITH roles AS (
    SELECT order_id, user_id, bool_or(state_id = '8') AS approved
    FROM stg_order_state_changes
    WHERE user_id IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(state_id = '3')
)
SELECT user_id,
    count(*) AS orders_calibrated,
    count(*) FILTER (approved) AS orders_with_both_roles,
    count(*) FILTER (user_calibrated = user_id AND user_approved = user_id) AS orders_flagged
FROM roles
JOIN int_orders_pivoted USING (order_id)
GROUP BY user_id
