-- uses: outcomes_as_of
SELECT as_of_date, rule_name,
    count(pdf_filename) AS certificates,
    count(*) FILTER (outcome = 'fail') AS failed,
    count(*) FILTER (outcome = 'unknown') AS undecided
FROM (
    SELECT as_of_date, unnest([
        'is_duty_segregation_compliant', 'has_missing_entry_note', 'is_date_synchronized', 'is_serial_synchronized',
        'is_temp_within_limits', 'is_humidity_within_limits', 'is_temp_uncertainty_valid', 'is_hum_uncertainty_valid'
    ]) AS rule_name
    FROM (SELECT DISTINCT CAST(_ingested_at AS DATE) AS as_of_date FROM ordenes)
)
LEFT JOIN outcomes_as_of USING (as_of_date, rule_name)
GROUP BY ALL
