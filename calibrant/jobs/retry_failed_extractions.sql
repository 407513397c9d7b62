-- uses: stg_pdf__parsed, stand_in_replies
WITH attempts AS (
    SELECT stored, retried,
        CASE
            WHEN retried.ai_status IS NULL THEN 'not_retried'
            WHEN starts_with(retried.ai_status, 'ERR_') THEN 'still_failed'
            ELSE 'replaced'
        END AS outcome
    FROM stg_pdf__parsed AS stored
    LEFT JOIN stand_in_replies AS retried ON retried.pdf_filename = stored.pdf_filename AND starts_with(stored.ai_status, 'ERR_')
)
SELECT stored.pdf_filename, stored.ai_status AS old_status,
    if(outcome = 'replaced', retried.ai_status, stored.ai_status) AS new_status,
    if(outcome = 'replaced', retried.order_id, stored.order_id) AS order_id,
    if(outcome = 'replaced', retried.serial_number, stored.serial_number) AS serial_number,
    outcome
FROM attempts
