-- uses: log_entries
SELECT table_name, if(id IS NULL, 'id_not_null', 'id_unique_per_load') AS check_name,
    id, _ingested_at AS loaded_at, count(*) AS row_count
FROM log_entries
GROUP BY ALL
HAVING id IS NULL OR row_count > 1
UNION ALL
SELECT table_name, 'id_unique', id, NULL, count(*) FROM log_entries GROUP BY table_name, id HAVING count(id) > 1
