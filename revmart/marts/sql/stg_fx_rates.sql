-- Exchange rates with typed values.
SELECT
    rate_id,
    IF(r.rate_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.rate_date AS DATE), NULL) AS rate_date,
    from_currency,
    to_currency,
    rate_type,
    try_cast(regexp_extract(r.rate, '^ *([-+]?[.0-9]+([eE][-+]?\d+)?) *$', 1) AS DECIMAL(10, 6)) AS rate,
    IF(r.created_at SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.created_at AS DATE), NULL) AS created_at
FROM raw_fx_rates AS r
