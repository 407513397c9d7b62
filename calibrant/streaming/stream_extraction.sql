-- uses: pending_replies
SELECT pdf_filename, file_timestamp, is_truncated, order_id, serial_number, calibration_date, ai_status FROM pending_replies
