-- uses: all_parsed_replies
SELECT pdf_filename, file_timestamp, ai_status, raw_certificate_id, serial_number, calibration_date, llm_raw_response
FROM all_parsed_replies
WHERE model_label = 'ledger' AND ai_status <> 'OK'
