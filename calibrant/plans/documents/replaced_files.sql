-- uses: extract_text
SELECT pdf_filename, modified_at, max(file_date) AS stored_date, modified_at > stored_date AS is_newer,
    CAST(max(length(extract_text.raw_text)) AS INTEGER) AS text_length
FROM extract_text
JOIN certificate_files USING (file_path)
JOIN certificate_texts ON pdf_filename = file_path
GROUP BY pdf_filename, modified_at
HAVING bool_and(extract_text.raw_text IS DISTINCT FROM certificate_texts.raw_text)
