-- uses: all_parsed_replies
WITH ballots AS (
    SELECT * REPLACE (trim(lower(serial_number), ' ') AS serial_number), nullif(ai_status = 'OK', false) AS vote
    FROM all_parsed_replies
    WHERE model_label <> 'ledger'
), carried AS (
    SELECT pdf_filename, count(vote) OVER (PARTITION BY pdf_filename) AS voters,
        if(2 * count(vote) OVER (PARTITION BY pdf_filename, order_id) > voters, order_id, NULL) AS order_id,
        if(2 * count(vote) OVER (PARTITION BY pdf_filename, serial_number) > voters, serial_number, NULL) AS serial_number,
        if(2 * count(vote) OVER (PARTITION BY pdf_filename, calibration_date) > voters, calibration_date, NULL) AS calibration_date,
        if(2 * count(vote) OVER (PARTITION BY pdf_filename, nominal_temperature_c) > voters, nominal_temperature_c, NULL)
            AS nominal_temperature_c,
        if(2 * count(vote) OVER (PARTITION BY pdf_filename, nominal_humidity_pct) > voters, nominal_humidity_pct, NULL)
            AS nominal_humidity_pct
    FROM ballots
)
SELECT *, order_id IS NULL OR serial_number IS NULL OR calibration_date IS NULL
    OR nominal_temperature_c IS NULL OR nominal_humidity_pct IS NULL AS needs_review
FROM (SELECT pdf_filename, count(*) AS replies, max(COLUMNS(* EXCLUDE (pdf_filename))) FROM carried GROUP BY pdf_filename)
