SELECT file_path AS pdf_filename, modified_at, size_bytes
FROM certificate_files
WHERE file_path ILIKE '%.pdf' AND NOT contains(file_path, '/')
    AND file_path NOT IN (SELECT pdf_filename FROM certificate_texts)
