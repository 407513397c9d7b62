-- uses: accepted_certificates
WITH versions AS (
    SELECT procedure_version, magnitude, max(lower_limit) AS lower_limit, max(upper_limit) AS upper_limit
    FROM (SELECT DISTINCT procedure_version, unnest(['temperature', 'humidity']) AS magnitude FROM ambiental_limits)
    LEFT JOIN ambiental_limits USING (procedure_version, magnitude)
    WHERE procedure_version IS NOT NULL
    GROUP BY ALL
), verdicts AS (
    SELECT versions.*, pdf_filename,
        (if(magnitude = 'temperature', nominal_temperature_c, nominal_humidity_pct)
            BETWEEN lower_limit AND upper_limit) IS TRUE AS passes,
        bool_or(passes AND procedure_version = 'v00') OVER (PARTITION BY pdf_filename, magnitude) AS passes_today
    FROM versions
    LEFT JOIN accepted_certificates ON true
)
SELECT procedure_version, magnitude, lower_limit, upper_limit,
    count(pdf_filename) FILTER (passes) AS passed,
    count(pdf_filename) FILTER (NOT passes) AS failed,
    count(pdf_filename) FILTER (passes_today AND NOT passes) AS newly_failed,
    count(pdf_filename) FILTER (passes AND NOT passes_today) AS newly_passed
FROM verdicts
GROUP BY ALL
