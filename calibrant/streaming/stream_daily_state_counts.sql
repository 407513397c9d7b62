SELECT CAST(created_at AS DATE) AS calendar_day, CAST(id_estado AS VARCHAR) AS state_id, count(DISTINCT id) AS event_count
FROM cambios_estados_ordenes
WHERE created_at IS NOT NULL
GROUP BY ALL
