-- uses: stg_pdf__parsed
SELECT pdf_filename,
    if(is_outgrown, NULL, certificate_id) AS certificate_id,
    if(is_outgrown, NULL, order_id) AS order_id,
    if(is_outgrown, 'ERR_INVALID_FORMAT', ai_status) AS ai_status,
    is_outgrown
FROM (SELECT *, (length(order_id) > 4) IS TRUE AS is_outgrown FROM stg_pdf__parsed)
