-- uses: stg_pdf__parsed
SELECT pdf_filename, ai_status,
    CAST(row_number() OVER (PARTITION BY ai_status ORDER BY sha256(pdf_filename)) AS INTEGER) AS draw_no,
    count(*) OVER (PARTITION BY ai_status) AS stratum_size,
    stratum_size / least(stratum_size, 30) AS weight
FROM stg_pdf__parsed
ANTI JOIN golden_dataset USING (pdf_filename)
QUALIFY draw_no <= 30
