SELECT DISTINCT pdf_filename, file_date, file_date + INTERVAL 48 HOUR AS deadline
FROM certificate_texts
LEFT JOIN extraction_ledger USING (pdf_filename)
WHERE (_processed_at BETWEEN file_date AND deadline) IS NOT TRUE
    AND deadline < (SELECT max(_processed_at) FROM extraction_ledger)
