-- uses: log_entries
WITH loads AS (
    SELECT table_name, _ingested_at AS loaded_at, count(*) AS row_count, list(DISTINCT id) AS ids
    FROM log_entries
    GROUP BY ALL
), paired AS (
    SELECT *, lag(ids, 1, []) OVER in_order AS previous_ids, lag(loaded_at) OVER in_order AS previous_load
    FROM loads
    WINDOW in_order AS (PARTITION BY table_name ORDER BY loaded_at)
)
SELECT table_name, loaded_at, row_count, len(ids) AS id_count,
    len(ids) - len(list_intersect(ids, previous_ids)) AS ids_added,
    len(previous_ids) - len(list_intersect(ids, previous_ids)) AS ids_dropped,
    date_diff('second', previous_load, loaded_at) / 3600 AS hours_since_previous
FROM paired
