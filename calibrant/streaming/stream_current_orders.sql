-- uses: stg_orders
SELECT *
FROM stg_orders
JOIN (SELECT CAST(id AS VARCHAR) AS order_id, max(_ingested_at) AS loaded_at FROM ordenes GROUP BY id) USING (order_id)
