WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no,
           array_to_string(list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING), ' ') AS shingle
    FROM (SELECT row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reached AS (
    SELECT row_no AS origin, row_no FROM worded
    UNION SELECT origin, other FROM reached JOIN links ON one = row_no
), components AS (
    SELECT origin AS row_no, min(doc_id) AS component_id, count(*) AS component_size
    FROM reached JOIN worded USING (row_no) GROUP BY origin
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, component_size
FROM worded JOIN components USING (row_no) LEFT JOIN sizes USING (row_no)
