-- uses: pending_replies
SELECT pdf_filename, CAST(ceil(place / ceil(count(*) OVER () / 4)) AS INTEGER) AS run_no, file_timestamp, order_id, ai_status
FROM pending_replies
