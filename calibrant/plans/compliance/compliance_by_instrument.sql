-- uses: rule_outcomes
SELECT CASE grouping(instrument_brand, instrument_model) WHEN 0 THEN 'model' WHEN 1 THEN 'brand' ELSE 'total' END AS grain,
    instrument_brand, instrument_model,
    count(DISTINCT pdf_filename) AS certificates,
    count(*) FILTER (outcome = 'fail') AS findings,
    count(DISTINCT pdf_filename) FILTER (outcome = 'fail') AS failing_certificates,
    count(*) FILTER (outcome = 'fail' AND rule_name = 'is_serial_synchronized') AS serial_mismatches
FROM rule_outcomes
GROUP BY ROLLUP (instrument_brand, instrument_model)
