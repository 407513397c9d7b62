-- uses: stg_order_state_changes
SELECT state_change_id, order_id, state_id, changed_at,
    row_number() OVER (visits ORDER BY changed_at NULLS LAST, CAST(state_change_id AS BIGINT)) AS rn_asc,
    row_number() OVER (visits ORDER BY changed_at DESC NULLS FIRST, CAST(state_change_id AS BIGINT) DESC) AS rn_desc
FROM stg_order_state_changes
WINDOW visits AS (PARTITION BY order_id, state_id)
