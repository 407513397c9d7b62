SELECT CAST(id AS VARCHAR) AS brand_id, arg_max_null(nombre, _ingested_at) AS instrument_brand
FROM marcas
GROUP BY id
