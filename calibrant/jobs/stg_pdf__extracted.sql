-- uses: all_reply_fields, pending_replies
SELECT pdf_filename, file_timestamp, is_truncated, has_json, raw_certificate_id, serial_number, _processed_at, false AS is_new
FROM all_reply_fields
WHERE model_label = 'ledger'
UNION ALL
SELECT pdf_filename, file_timestamp, is_truncated, ai_status <> 'ERR_JSON_NULL', raw_certificate_id, serial_number,
    TIMESTAMP '2026-06-02 00:00:00', true
FROM pending_replies
WHERE place <= 100
