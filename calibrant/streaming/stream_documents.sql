-- uses: extract_text
SELECT file_path AS pdf_filename, modified_at AS file_date, raw_text
FROM extract_text
JOIN certificate_files USING (file_path)
WHERE NOT contains(file_path, '/')
