-- uses: accepted_certificates
WITH claims AS (
    SELECT pdf_filename,
        unnest(['certificate_id', 'serial_number', 'nominal_temperature_c', 'nominal_humidity_pct']) AS field_name,
        unnest([certificate_id, serial_number, NULL, NULL]) AS text_value,
        unnest([NULL, NULL, nominal_temperature_c, nominal_humidity_pct]) AS number_value
    FROM accepted_certificates
), searchable AS (
    SELECT pdf_filename, lower(raw_text) AS lowered,
        [CAST(replace(number, ',', '.') AS DOUBLE) FOR number IN regexp_extract_all(raw_text, '[0-9]+(?:[.,][0-9]+)?')] AS numbers
    FROM certificate_texts
    WHERE raw_text IS NOT NULL
)
SELECT pdf_filename, field_name, text_value, number_value
FROM claims
JOIN searchable USING (pdf_filename)
WHERE text_value IS NOT NULL OR number_value IS NOT NULL
GROUP BY pdf_filename, field_name, text_value, number_value
HAVING NOT bool_or(coalesce(contains(lowered, trim(lower(text_value), ' ')), list_contains(numbers, abs(number_value))))
