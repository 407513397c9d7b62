-- uses: stg_customer_instruments, stg_models, stg_brands
SELECT instrument_id, serial_number, instrument_brand, instrument_model
FROM stg_customer_instruments
LEFT JOIN stg_models USING (model_id)
LEFT JOIN stg_brands USING (brand_id)
WHERE customer_id <> '124'
