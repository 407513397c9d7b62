-- uses: log_entries
SELECT table_name, id, last_seen, min(_ingested_at) AS missing_since, count(*) AS loads_missed
FROM (SELECT table_name, id, max(_ingested_at) AS last_seen FROM log_entries GROUP BY ALL)
JOIN (SELECT DISTINCT table_name, _ingested_at FROM log_entries) USING (table_name)
WHERE _ingested_at > last_seen
GROUP BY ALL
