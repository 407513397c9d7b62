-- uses: all_reply_fields
SELECT pdf_filename, has_json, raw_certificate_id, serial_number, raw_date,
    raw_temperature, raw_temp_u, raw_humidity, raw_hum_u
FROM all_reply_fields
WHERE model_label = 'ledger'
