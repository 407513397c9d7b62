WITH cells AS (
    SELECT 'ordenes' AS table_name, id, _ingested_at, 'id_instrumento_cliente' AS column_name,
        id_instrumento_cliente IS NULL AS is_missing
    FROM ordenes
    UNION ALL
    SELECT 'cambios_estados_ordenes', id, _ingested_at, unnest(['id_orden', 'id_estado', 'id_usuario', 'created_at']),
        unnest([id_orden IS NULL, id_estado IS NULL, id_usuario IS NULL, created_at IS NULL])
    FROM cambios_estados_ordenes
    UNION ALL
    SELECT 'instrumentos_clientes', id, _ingested_at, unnest(['id_cliente', 'id_modelo', 'nro_serie']),
        unnest([id_cliente IS NULL, id_modelo IS NULL, nro_serie IS NULL])
    FROM instrumentos_clientes
)
SELECT table_name, id, column_name, max(_ingested_at) AS loaded_at
FROM cells
GROUP BY ALL
HAVING arg_max(is_missing, _ingested_at)
