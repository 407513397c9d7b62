-- uses: check_unique
SELECT table_name, check_name,
    CAST(if(check_name = 'id_not_null', coalesce(sum(row_count), 0), count(row_count)) AS BIGINT) AS failures,
    CAST(coalesce(sum(row_count), 0) AS BIGINT) AS failing_rows,
    if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT table_name, unnest(['id_not_null', 'id_unique', 'id_unique_per_load']) AS check_name
    FROM unnest(['ordenes', 'cambios_estados_ordenes', 'instrumentos_clientes', 'modelos', 'marcas']) AS logs(table_name)
)
LEFT JOIN check_unique USING (table_name, check_name)
GROUP BY table_name, check_name
