-- uses: stg_pdf__parsed, stg_orders
SELECT pdf_filename, is_file IS NOT NULL AS on_server, coalesce(texts, 0) AS text_rows, ai_status,
    CASE
        WHEN ai_status = 'OK' THEN if(order_id IN (SELECT order_id FROM stg_orders), 'audited', 'orphan')
        WHEN ai_status <> 'OK' THEN 'in_review'
        WHEN texts > 0 THEN 'awaiting_model'
        ELSE 'awaiting_text'
    END AS stage
FROM (
    SELECT file_path AS pdf_filename, true AS is_file
    FROM certificate_files
    WHERE file_path ILIKE '%.pdf' AND NOT contains(file_path, '/')
)
FULL JOIN (SELECT pdf_filename, count(*) AS texts FROM certificate_texts GROUP BY ALL) USING (pdf_filename)
FULL JOIN stg_pdf__parsed USING (pdf_filename)
