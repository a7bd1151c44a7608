-- Meter readings with typed values.
SELECT
    usage_id,
    api_key_id,
    account_id,
    IF(r.usage_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.usage_date AS DATE), NULL) AS usage_date,
    try_cast(regexp_extract(r.units_consumed, '^ *([-+]?[.0-9]+([eE][-+]?\d+)?) *$', 1) AS DECIMAL(12, 4))
        AS units_consumed,
    try_cast(regexp_extract(r.unit_rate, '^ *([-+]?[.0-9]+([eE][-+]?\d+)?) *$', 1) AS DECIMAL(10, 5))
        AS unit_rate,
    currency,
    IF(r.created_at SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.created_at AS DATE), NULL) AS created_at
FROM raw_usage_daily AS r
