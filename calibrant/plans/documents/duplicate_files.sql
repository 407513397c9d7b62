-- uses: extract_text
SELECT file_path AS pdf_filename,
    first(file_path) OVER (PARTITION BY file_bytes ORDER BY date_trunc('second', modified_at), file_path) AS original,
    count(*) OVER (PARTITION BY file_bytes) AS copies,
    octet_length(file_bytes) AS size_bytes
FROM certificate_files
WHERE file_path ILIKE '%.pdf' AND NOT contains(file_path, '/')
    AND file_path IN (SELECT file_path FROM extract_text WHERE page_count IS NOT NULL AND raw_text <> '')
QUALIFY pdf_filename <> original
