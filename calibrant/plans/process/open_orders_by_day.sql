-- uses: placed_events
WITH stays AS (
    SELECT state_id, CAST(changed_at AS DATE) AS arrived,
        coalesce(lead(arrived) OVER (PARTITION BY order_id ORDER BY step), max(arrived) OVER () + 1) AS departed
    FROM placed_events
)
SELECT calendar_day, state_id, count(*) AS order_count
FROM (
    SELECT CAST(unnest(range(arrived, departed, INTERVAL 1 DAY)) AS DATE) AS calendar_day, state_id
    FROM stays
    WHERE state_id IN ('1', '2', '3', '4', '8')
)
GROUP BY ALL
