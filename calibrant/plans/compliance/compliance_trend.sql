-- uses: rule_outcomes
WITH monthly AS (
    SELECT CAST(date_trunc('month', calibration_date) AS DATE) AS month_start, rule_name,
        count(*) AS certificates,
        count(*) FILTER (outcome = 'fail') AS failed,
        count(*) FILTER (outcome = 'unknown') AS undecided
    FROM rule_outcomes
    GROUP BY ALL
)
SELECT *, failed / certificates AS fail_rate, (
    SELECT sum(recent.failed) / sum(recent.certificates)
    FROM monthly AS recent
    WHERE recent.rule_name = monthly.rule_name
        AND date_diff('month', recent.month_start, monthly.month_start) BETWEEN 0 AND 2
) AS rolling_fail_rate
FROM monthly
