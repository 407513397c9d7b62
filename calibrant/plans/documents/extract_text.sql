-- A BLOB prints as ASCII with \xNN for every other byte; each NN is that byte's Latin-1 code point.
WITH printed AS MATERIALIZED (
    SELECT file_path, string_split(CAST(file_bytes AS VARCHAR), '\x') AS pieces
    FROM certificate_files
    WHERE file_path ILIKE '%.pdf'
), latin1 AS MATERIALIZED (
    SELECT file_path,
        concat(pieces[1], array_to_string([chr(CAST('0x' || piece[:2] AS INTEGER)) || piece[3:] FOR piece IN pieces[2:]], '')) AS content
    FROM printed
), lines AS (
    SELECT *, count(*) FILTER (line = 'BT') OVER (PARTITION BY file_path ORDER BY line_no) AS page_no
    FROM (
        SELECT file_path, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
        FROM (
            SELECT file_path, string_split(content, chr(10)) AS all_lines
            FROM latin1
            WHERE starts_with(content, '%PDF-') AND contains(content, '%%EOF')
        )
    )
), pages AS (
    SELECT file_path, page_no,
        string_agg(regexp_replace(line[2:-5], '\\(.)', '\1', 'g'), chr(10) ORDER BY line_no)
            FILTER (page_no > 0 AND line LIKE '(%) Tj') AS page_text
    FROM lines
    GROUP BY ALL
), decoded AS (
    SELECT file_path, CAST(max(page_no) AS INTEGER) AS page_count,
        coalesce(string_agg(nullif(page_text, '') || chr(10), '' ORDER BY page_no), '') AS raw_text
    FROM pages
    GROUP BY file_path
)
SELECT file_path, page_count, coalesce(raw_text, 'ERROR_PDF: unreadable') AS raw_text
FROM latin1
LEFT JOIN decoded USING (file_path)
