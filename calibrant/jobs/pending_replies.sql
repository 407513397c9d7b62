-- uses: stand_in_replies
SELECT *, row_number() OVER (ORDER BY file_timestamp, pdf_filename) AS place
FROM stand_in_replies
ANTI JOIN extraction_ledger USING (pdf_filename)
