WITH newest AS (
    SELECT 'ordenes' AS table_name, max(_ingested_at) AS loaded_at FROM ordenes
    UNION ALL
    SELECT 'cambios_estados_ordenes', max(_ingested_at) FROM cambios_estados_ordenes
), checked AS (
    SELECT table_name,
        unnest(CAST(['2026-06-02 00:00:00', '2026-06-03 00:01:00', '2026-06-04 00:01:00'] AS TIMESTAMP[])) AS checked_at,
        loaded_at
    FROM newest
)
SELECT *, date_diff('second', loaded_at, checked_at) / 3600 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 72 THEN 'error' WHEN age_hours > 48 THEN 'warn' ELSE 'pass' END AS status
FROM checked
