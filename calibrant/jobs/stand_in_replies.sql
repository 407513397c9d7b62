-- uses: chosen_documents
-- What the offline stand-in reads in each stored document, and the status of its reply.
WITH labelled AS MATERIALIZED (
    SELECT *, [
        regexp_extract(clipped_text, '(?m)^' || pattern, 1)
        FOR pattern IN [
            'Certificado:(.*)', 'Serie:(.*)', 'Calibrado el:(.*)', 'Temperatura \(°C\):(.*)', 'Humedad \(%\):(.*)'
        ]
    ] AS rests
    FROM chosen_documents
), found AS (
    SELECT *, [
        nullif(trim(part, ' '), '')
        FOR part IN [
            rests[1], rests[2], rests[3],
            split_part(rests[4], '±', 1), regexp_extract(rests[4], '±(.*)', 1),
            split_part(rests[5], '±', 1), regexp_extract(rests[5], '±(.*)', 1)
        ]
    ] AS said
    FROM labelled
)
SELECT pdf_filename, file_date AS file_timestamp, is_truncated,
    said[1] AS raw_certificate_id, said[2] AS serial_number, said[3] AS raw_date,
    said[4] AS raw_temperature, said[5] AS raw_temp_u, said[6] AS raw_humidity, said[7] AS raw_hum_u,
    nullif(regexp_extract(said[1], '^([0-9]{4,})/[0-9]{2}$', 1), '') AS order_id,
    if(regexp_full_match(said[3], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), CAST(try_strptime(said[3], '%d/%m/%Y') AS DATE), NULL)
        AS calibration_date,
    CASE
        WHEN order_id IS NOT NULL THEN if(is_truncated, 'WARN_TRUNCATED', 'OK')
        WHEN said[1] IS NOT NULL THEN 'ERR_INVALID_FORMAT'
        ELSE if(clipped_text IS NULL, 'ERR_JSON_NULL', 'ERR_MISSING_ID')
    END AS ai_status
FROM found
