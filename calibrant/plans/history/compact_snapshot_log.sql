WITH numbered AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY _ingested_at) AS load_no FROM instrumentos_clientes
), marked AS (
    SELECT *, row(load_no - 1, id_cliente, id_modelo, nro_serie, id_interno_empresa) IS DISTINCT FROM
        lag(row(load_no, id_cliente, id_modelo, nro_serie, id_interno_empresa)) OVER (PARTITION BY id ORDER BY load_no) AS starts_run
    FROM numbered
)
SELECT id, min(_ingested_at) AS first_load, max(_ingested_at) AS last_load, count(*) AS load_count,
    id_cliente, id_modelo, nro_serie, id_interno_empresa
FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY id ORDER BY load_no) AS run FROM marked)
GROUP BY id, run, id_cliente, id_modelo, nro_serie, id_interno_empresa
