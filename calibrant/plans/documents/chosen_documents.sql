SELECT pdf_filename, file_date,
    CAST(length(raw_text) AS INTEGER) AS text_length,
    length(raw_text) > 10000 AS is_truncated,
    raw_text[:10000] AS clipped_text
FROM certificate_texts
QUALIFY row_number() OVER (PARTITION BY pdf_filename ORDER BY file_date DESC, raw_text DESC NULLS LAST) = 1
