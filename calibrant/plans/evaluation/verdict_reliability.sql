-- uses: judged_certificates
WITH verdicts AS (
    SELECT unnest(['is_serial_synchronized', 'is_temp_within_limits', 'is_humidity_within_limits']) AS rule_name,
        unnest([true_serial_number IS NOT NULL, true_temperature IS NOT NULL, true_humidity IS NOT NULL]) AS is_filled,
        unnest([is_serial_synchronized, is_temp_within_limits, is_humidity_within_limits]) AS as_extracted,
        unnest([
            trim(lower(true_serial_number), ' ') = trim(lower(registered_serial_number), ' '),
            true_temperature BETWEEN temperature_lower AND temperature_upper,
            true_humidity BETWEEN humidity_lower AND humidity_upper
        ]) IS TRUE AS as_labelled
    FROM golden_dataset
    JOIN (SELECT DISTINCT ON (pdf_filename) * FROM judged_certificates) USING (pdf_filename)
)
SELECT rule_name,
    count(*) FILTER (as_extracted AND as_labelled) AS both_pass,
    count(*) FILTER (NOT as_extracted AND NOT as_labelled) AS both_fail,
    count(*) FILTER (as_labelled AND NOT as_extracted) AS false_alarms,
    count(*) FILTER (as_extracted AND NOT as_labelled) AS hidden_violations
FROM unnest(['is_serial_synchronized', 'is_temp_within_limits', 'is_humidity_within_limits']) AS judged(rule_name)
LEFT JOIN (SELECT * FROM verdicts WHERE is_filled) USING (rule_name)
GROUP BY rule_name
