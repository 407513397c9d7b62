SELECT DISTINCT ON (id)
    CAST(id AS VARCHAR) AS instrument_id,
    CAST(id_cliente AS VARCHAR) AS customer_id,
    CAST(id_modelo AS VARCHAR) AS model_id,
    nro_serie AS serial_number,
    id_interno_empresa AS internal_id
FROM instrumentos_clientes
ORDER BY id, _ingested_at DESC
