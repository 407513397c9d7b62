-- uses: stg_order_state_changes
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, CAST(state_change_id AS BIGINT)) AS step
FROM stg_order_state_changes
WHERE order_id IS NOT NULL AND state_id IS NOT NULL AND changed_at IS NOT NULL
