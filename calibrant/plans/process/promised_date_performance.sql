-- uses: stg_orders, int_orders_pivoted
SELECT CAST(date_trunc('month', promised_date) AS DATE) AS month_start, priority_level,
    count(*) FILTER (delivered_on <= promised_date) AS on_time,
    count(*) FILTER (delivered_on > promised_date) AS late,
    count(*) FILTER (delivered_on IS NULL) AS undelivered,
    on_time / nullif(on_time + late, 0) AS on_time_rate,
    avg(delivered_on - promised_date) FILTER (delivered_on > promised_date) AS mean_days_late
FROM (SELECT *, CAST(delivered_at AS DATE) AS delivered_on FROM stg_orders)
LEFT JOIN int_orders_pivoted USING (order_id)
WHERE promised_date IS NOT NULL AND ts_canceled IS NULL
GROUP BY month_start, priority_level
