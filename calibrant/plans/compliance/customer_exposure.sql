-- uses: rule_outcomes, stg_customer_instruments
SELECT customer_id,
    count(DISTINCT pdf_filename) AS certificates,
    count(DISTINCT pdf_filename) FILTER (outcome = 'fail') AS failing_certificates,
    count(DISTINCT instrument_id) FILTER (outcome = 'fail') AS affected_instruments,
    min(calibration_date) FILTER (outcome = 'fail') AS first_date,
    max(calibration_date) FILTER (outcome = 'fail') AS last_date,
    rank() OVER (ORDER BY failing_certificates DESC) AS exposure_rank
FROM rule_outcomes
JOIN stg_customer_instruments USING (instrument_id)
WHERE customer_id <> '124'
GROUP BY customer_id
HAVING failing_certificates > 0
