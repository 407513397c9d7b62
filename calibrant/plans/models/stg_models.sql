SELECT DISTINCT ON (id)
    CAST(id AS VARCHAR) AS model_id,
    CAST(id_marca AS VARCHAR) AS brand_id,
    CAST(id_tipo_instrumento AS VARCHAR) AS instrument_type_id,
    nombre AS instrument_model
FROM modelos
ORDER BY id, _ingested_at DESC
