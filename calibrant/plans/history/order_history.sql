WITH starts AS (
    SELECT *, row(
        id_instrumento_cliente, remito_in, remito_out, id_ultimo_estado, prioridad, calibracion_in_situ, created_at,
        fecha_ingreso, fecha_calibracion, fecha_aprobado, fecha_certificado, fecha_entrega, fechapactada
    ) AS content
    FROM (SELECT DISTINCT * FROM ordenes)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY _ingested_at)
)
SELECT id,
    CAST(row_number() OVER versions AS INTEGER) AS version_no,
    _ingested_at AS valid_from,
    lead(_ingested_at) OVER versions AS valid_to,
    * EXCLUDE (id, _ingested_at, content)
FROM starts
WINDOW versions AS (PARTITION BY id ORDER BY _ingested_at)
