-- Products with typed values.
SELECT
    product_id,
    trim(r.product_name, ' ') AS product_name,
    product_type,
    try_cast(regexp_extract(r.base_mrr_usd, '^ *([-+]?[.0-9]+([eE][-+]?\d+)?) *$', 1) AS DECIMAL(38, 0))
        AS base_mrr_usd,
    IF(r.created_at SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.created_at AS DATE), NULL) AS created_at
FROM raw_products AS r
