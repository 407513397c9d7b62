WITH cells AS (
    SELECT DISTINCT id, _ingested_at AS loaded_at,
        unnest(['id_orden', 'id_estado', 'id_usuario', 'created_at', 'motivo']) AS column_name,
        unnest([
            CAST(id_orden AS VARCHAR), CAST(id_estado AS VARCHAR), CAST(id_usuario AS VARCHAR),
            strftime(created_at, '%Y-%m-%d %H:%M:%S'), motivo
        ]) AS new_value
    FROM cambios_estados_ordenes
)
SELECT id, loaded_at, column_name, lag(new_value) OVER loads AS old_value, new_value
FROM cells
WINDOW loads AS (PARTITION BY id, column_name ORDER BY loaded_at)
QUALIFY row_number() OVER loads > 1 AND old_value IS DISTINCT FROM new_value
