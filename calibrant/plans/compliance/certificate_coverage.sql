-- uses: stg_orders, stg_pdf__parsed, int_orders_pivoted
SELECT order_id,
    count(*) FILTER (ai_status = 'OK') AS accepted_files,
    count(*) FILTER (ai_status <> 'OK') AS held_files,
    CASE
        WHEN count(priority_level) = 0 THEN 'orphan'
        WHEN accepted_files > 0 THEN 'audited'
        WHEN held_files > 0 THEN 'in_review'
        WHEN count(certified_at) > 0 THEN 'missing'
        ELSE 'not_due'
    END AS coverage,
    count(ts_canceled) > 0 AS is_canceled
FROM (SELECT * FROM stg_orders FULL JOIN stg_pdf__parsed USING (order_id))
LEFT JOIN int_orders_pivoted USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
