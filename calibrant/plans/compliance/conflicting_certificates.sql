-- uses: accepted_certificates
SELECT order_id,
    count(*) AS file_count,
    last(pdf_filename ORDER BY file_timestamp, pdf_filename) AS latest_file,
    count(DISTINCT trim(lower(serial_number), ' ')) AS serials,
    count(DISTINCT calibration_date) AS dates,
    count(DISTINCT nominal_temperature_c) AS temperatures,
    count(DISTINCT nominal_humidity_pct) AS humidities,
    greatest(serials, dates, temperatures, humidities) > 1 AS has_conflict
FROM accepted_certificates
GROUP BY order_id
HAVING file_count > 1
