-- uses: stg_customer_instruments, stg_orders
WITH RECURSIVE marks AS (
    SELECT CAST(instrument_id AS BIGINT) AS record,
        unnest(['model ' || model_id, 'customer ' || customer_id]) AS scope,
        trim(lower(unnest([serial_number, internal_id])), ' ') AS mark
    FROM stg_customer_instruments
), links AS MATERIALIZED (
    SELECT DISTINCT one.record, other.record AS neighbour
    FROM marks AS one
    JOIN marks AS other USING (scope, mark)
    WHERE regexp_matches(mark, '[0-9]')
), reached(record, origin) AS (
    SELECT record, record FROM marks
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (record) WHERE origin < neighbour
), members AS (
    SELECT CAST(record AS VARCHAR) AS instrument_id, CAST(min(origin) AS VARCHAR) AS group_id FROM reached GROUP BY record
)
SELECT instrument_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    CAST(sum(count(order_id)) OVER (PARTITION BY group_id) AS BIGINT) AS group_orders
FROM members
LEFT JOIN stg_orders USING (instrument_id)
GROUP BY instrument_id, group_id
