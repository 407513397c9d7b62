WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', NULL, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT side, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id AS item_id, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (SELECT id, words, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 8, 2))) AS place
          FROM worded WHERE side = 'item' AND len(words) > 0)
), ahead AS (
    SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded WHERE side = 'document')
), stretches AS (
    SELECT row_no, place, width, array_to_string(words[1:width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT row_no, item_id, unnest(range(place, place + width)) AS hit FROM stretches JOIN windows USING (width, passage))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE side = 'document'
