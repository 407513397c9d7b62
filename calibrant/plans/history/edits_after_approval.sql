-- uses: accepted_certificates
SELECT CAST(later.id AS VARCHAR) AS order_id, later._ingested_at AS loaded_at, earlier.fecha_aprobado AS approved_at,
    later.id_instrumento_cliente IS DISTINCT FROM earlier.id_instrumento_cliente AS instrument_changed,
    later.remito_in IS DISTINCT FROM earlier.remito_in AS entry_note_changed,
    later.calibracion_in_situ IS DISTINCT FROM earlier.calibracion_in_situ AS onsite_changed,
    later.fecha_calibracion IS DISTINCT FROM earlier.fecha_calibracion AS calibration_time_changed,
    (SELECT count(*) FROM accepted_certificates AS files WHERE files.order_id = CAST(later.id AS VARCHAR)) AS accepted_files
FROM (SELECT DISTINCT * FROM ordenes) AS later
ASOF JOIN ordenes AS earlier ON earlier.id = later.id AND earlier._ingested_at < later._ingested_at
WHERE approved_at IS NOT NULL
    AND (instrument_changed OR entry_note_changed OR onsite_changed OR calibration_time_changed)
