-- uses: stg_order_state_changes
WITH per_state AS (
    SELECT order_id, state_id, {
        'earliest': min(changed_at),
        'latest': max(changed_at),
        'lowest': min(user_id),
        'users': list(user_id ORDER BY changed_at NULLS LAST, CAST(state_change_id AS BIGINT))
    } AS visits
    FROM stg_order_state_changes
    GROUP BY order_id, state_id
), per_order AS (
    SELECT order_id, map(list(coalesce(state_id, '')), list(visits)) AS state FROM per_state GROUP BY order_id
)
SELECT order_id,
    state['1'].earliest AS ts_entered, state['2'].earliest AS ts_in_process, state['3'].earliest AS ts_calibrated,
    state['4'].latest AS ts_emitted, state['8'].latest AS ts_approved,
    state['5'].earliest AS ts_uploaded, state['6'].earliest AS ts_canceled,
    state['1'].lowest AS user_entered, state['2'].lowest AS user_in_process, state['3'].users[1] AS user_calibrated,
    state['4'].users[-1] AS user_emitted, state['8'].users[-1] AS user_approved, state['5'].users[1] AS user_uploaded,
    (floor(epoch(ts_in_process)) - floor(epoch(ts_entered))) / 86400 AS days_entered,
    (floor(epoch(ts_calibrated)) - floor(epoch(ts_in_process))) / 86400 AS days_in_process,
    (floor(epoch(ts_emitted)) - floor(epoch(ts_calibrated))) / 86400 AS days_to_emit,
    (floor(epoch(ts_approved)) - floor(epoch(ts_emitted))) / 86400 AS days_to_approve,
    (floor(epoch(ts_uploaded)) - floor(epoch(ts_approved))) / 86400 AS days_to_upload,
    (floor(epoch(ts_uploaded)) - floor(epoch(ts_calibrated))) / 86400 AS days_certificate_delay
FROM per_order
