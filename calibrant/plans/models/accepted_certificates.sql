-- uses: stg_pdf__parsed
SELECT * FROM stg_pdf__parsed WHERE ai_status = 'OK'
