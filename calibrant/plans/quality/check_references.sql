-- uses: log_entries, stg_order_state_changes, stg_orders, stg_customer_instruments, stg_models
WITH pointers AS (
    SELECT 'ordenes' AS table_name, state_change_id AS child, order_id AS target FROM stg_order_state_changes
    UNION ALL SELECT 'instrumentos_clientes', order_id, instrument_id FROM stg_orders
    UNION ALL SELECT 'modelos', instrument_id, model_id FROM stg_customer_instruments
    UNION ALL SELECT 'marcas', model_id, brand_id FROM stg_models
), targets AS (
    SELECT table_name, CAST(id AS VARCHAR) AS target,
        max(_ingested_at) < max(max(_ingested_at)) OVER (PARTITION BY table_name) AS is_deleted
    FROM log_entries
    GROUP BY table_name, id
)
SELECT link_column,
    count(child) AS child_rows,
    count(child) - count(target) AS null_rows,
    count(target) FILTER (is_deleted IS NULL) AS dangling_rows,
    count(DISTINCT target) FILTER (is_deleted IS NULL) AS dangling_keys,
    count(target) FILTER (is_deleted) AS deleted_target_rows
FROM (VALUES
    ('id_orden', 'ordenes'), ('id_instrumento_cliente', 'instrumentos_clientes'), ('id_modelo', 'modelos'), ('id_marca', 'marcas')
) AS links(link_column, table_name)
LEFT JOIN pointers USING (table_name)
LEFT JOIN targets USING (table_name, target)
GROUP BY link_column
