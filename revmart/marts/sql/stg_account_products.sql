-- Holdings with typed values.
SELECT
    bridge_id,
    account_id,
    product_id,
    IF(r.start_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.start_date AS DATE), NULL) AS start_date,
    IF(r.end_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.end_date AS DATE), NULL) AS end_date,
    try_cast(regexp_extract(r.discount_pct, '^ *([-+]?[.0-9]+([eE][-+]?\d+)?) *$', 1) AS DECIMAL(5, 2))
        AS discount_pct,
    lower(r.is_bundled) IN ('true', 't', 'yes', 'y', '1') AS is_bundled,
    IF(r.created_at SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.created_at AS DATE), NULL) AS created_at
FROM raw_account_products AS r
