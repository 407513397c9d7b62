-- uses: judged_certificates, dim_instruments
-- DuckDB measures edit distance in bytes, so the characters of each pair are first mapped to single bytes.
WITH mismatches AS (
    SELECT *,
        trim(lower(serial_number), ' ') AS printed,
        trim(lower(registered_serial_number), ' ') AS registered,
        array_to_string(list_sort(list_distinct(string_split(printed || registered, ''))), '') AS alphabet,
        array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS single_bytes
    FROM judged_certificates
    WHERE NOT (is_serial_synchronized AND is_date_synchronized)
)
SELECT DISTINCT pdf_filename, order_id,
    CASE
        WHEN is_serial_synchronized THEN NULL
        WHEN priority_level IS NULL THEN 'no_order'
        WHEN (instrument_id IN (SELECT instrument_id FROM dim_instruments)) IS NOT TRUE THEN 'no_instrument'
        WHEN printed IS NULL OR registered IS NULL THEN 'missing_serial'
        ELSE 'different'
    END AS serial_cause,
    CAST(levenshtein(translate(printed, alphabet, single_bytes), translate(registered, alphabet, single_bytes))
        AS INTEGER) AS edit_distance,
    CAST(calibration_date - CAST(calibrated_at AS DATE) AS INTEGER) AS day_offset
FROM mismatches
