-- The text fields of every reply, from the ledger and from the trials.
-- DuckDB's JSON reader also takes trailing commas, NaN and repeated keys, so those are ruled out here.
WITH replies AS (
    SELECT 'ledger' AS model_label, * FROM extraction_ledger
    UNION ALL BY NAME
    SELECT 'trial:' || model_name AS model_label, * FROM trial_responses
), braced AS (
    SELECT *,
        regexp_extract(llm_raw_response, '\{[^}]*\}') AS body,
        regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g') AS skeleton
    FROM replies
), readable AS MATERIALIZED (
    SELECT *, if(json_valid(body) AND NOT regexp_matches(skeleton, '(?i),\s*[}\]]|nan|inf'), body, NULL) AS lenient
    FROM braced
), objects AS MATERIALIZED (
    SELECT *, if(len(json_keys(lenient)) = list_unique(json_keys(lenient)), lenient, NULL) AS doc
    FROM readable
), texts AS (
    SELECT *, [
        if(json_type(doc, key) = 'DOUBLE', regexp_replace(doc ->> key, '\.0$', ''), doc ->> key)
        FOR key IN [
            'certificate_id', 'certificate_nro', 'id', 'serial_number', 'calibration_date',
            'raw_temperature', 'raw_temp_u', 'raw_humidity', 'raw_hum_u'
        ]
    ] AS said
    FROM objects
)
SELECT * EXCLUDE (body, skeleton, lenient, doc, said),
    doc IS NOT NULL AS has_json,
    coalesce(said[1], said[2], said[3]) AS raw_certificate_id,
    said[4] AS serial_number, said[5] AS raw_date,
    said[6] AS raw_temperature, said[7] AS raw_temp_u, said[8] AS raw_humidity, said[9] AS raw_hum_u
FROM texts
