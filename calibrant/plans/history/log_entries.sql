-- The id and stamp of every row of the five snapshot logs.
SELECT 'ordenes' AS table_name, id, _ingested_at FROM ordenes
UNION ALL SELECT 'cambios_estados_ordenes', id, _ingested_at FROM cambios_estados_ordenes
UNION ALL SELECT 'instrumentos_clientes', id, _ingested_at FROM instrumentos_clientes
UNION ALL SELECT 'modelos', id, _ingested_at FROM modelos
UNION ALL SELECT 'marcas', id, _ingested_at FROM marcas
