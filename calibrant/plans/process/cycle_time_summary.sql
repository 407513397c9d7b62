-- uses: stage_durations, stg_orders
SELECT priority_level, stage,
    count(*) AS order_count,
    count(*) FILTER (duration < 0) AS negative_count,
    avg(duration) AS mean_days,
    quantile_cont(duration, 0.5) AS median_days,
    quantile_cont(duration, 0.9) AS p90_days,
    max(duration) AS max_days
FROM stage_durations
LEFT JOIN stg_orders USING (order_id)
GROUP BY ALL
