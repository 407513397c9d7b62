-- uses: placed_events
SELECT earlier.state_id AS from_state, later.state_id AS to_state,
    count(*) AS transitions,
    count(DISTINCT later.order_id) AS order_count,
    count(*) FILTER (earlier.user_id <> later.user_id) AS handovers,
    avg(date_diff('second', earlier.changed_at, later.changed_at)) / 3600 AS mean_hours,
    max(date_diff('second', earlier.changed_at, later.changed_at)) / 3600 AS max_hours
FROM placed_events AS earlier
JOIN placed_events AS later ON later.order_id = earlier.order_id AND later.step = earlier.step + 1
GROUP BY ALL
