-- uses: placed_events
WITH paths AS (
    SELECT string_agg(state_id, '>' ORDER BY first_step) AS state_path, sum(visits) AS events, count(*) AS states
    FROM (SELECT order_id, state_id, min(step) AS first_step, count(*) AS visits FROM placed_events GROUP BY ALL)
    GROUP BY order_id
)
SELECT state_path,
    count(*) AS order_count,
    CAST(sum(events) AS BIGINT) AS event_count,
    count(*) FILTER (events > states) AS orders_with_repeats,
    count(*) / (SELECT count(*) FROM paths) AS share
FROM paths
GROUP BY state_path
