-- uses: outcomes_as_of, audit_findings
SELECT pdf_filename, rule_name, order_id, if(count(*) = 2, 'open', any_value(alone)) AS status
FROM (
    SELECT pdf_filename, rule_name, order_id, outcome, 'resolved' AS alone
    FROM outcomes_as_of
    WHERE as_of_date = (SELECT CAST(min(_ingested_at) AS DATE) FROM ordenes)
    UNION ALL
    SELECT *, 'new' FROM audit_findings
)
WHERE outcome = 'fail'
GROUP BY ALL
