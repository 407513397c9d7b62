-- uses: dim_instruments, stg_orders, int_orders_pivoted, stg_pdf__extracted, fct_audit
SELECT * FROM (VALUES
    ('stg_brands', 'staging', 'view', (SELECT count(*) FROM stg_brands)),
    ('stg_models', 'staging', 'view', (SELECT count(*) FROM stg_models)),
    ('stg_customer_instruments', 'staging', 'view', (SELECT count(*) FROM stg_customer_instruments)),
    ('stg_orders', 'staging', 'view', (SELECT count(*) FROM stg_orders)),
    ('stg_order_state_changes', 'staging', 'view', (SELECT count(*) FROM stg_order_state_changes)),
    ('stg_pdf__extracted', 'staging', 'incremental', (SELECT count(*) FROM stg_pdf__extracted)),
    ('stg_pdf__parsed', 'staging', 'view', (SELECT count(*) FROM stg_pdf__extracted)),
    ('int_orders_pivoted', 'intermediate', 'table', (SELECT count(*) FROM int_orders_pivoted)),
    ('dim_instruments', 'analytics', 'view', (SELECT count(*) FROM dim_instruments)),
    ('fct_audit', 'analytics', 'table', (SELECT count(*) FROM fct_audit) + (
        SELECT count(*)
        FROM pending_replies
        LEFT JOIN ambiental_u ON calibration_date BETWEEN valid_from AND valid_to
        WHERE place <= 100 AND ai_status = 'OK'
    )),
    ('fct_ai_accuracy', 'analytics', 'table', (SELECT count(*) FROM golden_dataset))
) AS models(model_name, layer, stored_as, row_count)
