-- Recurring charges with typed values.
SELECT
    subscription_id,
    account_id,
    product_id,
    IF(r.billing_month SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.billing_month AS DATE), NULL) AS billing_month,
    try_cast(regexp_extract(r.mrr_amount, '^ *([-+]?[.0-9]+([eE][-+]?\d+)?) *$', 1) AS DECIMAL(12, 2))
        AS mrr_amount,
    currency,
    billing_type,
    status,
    IF(r.created_at SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.created_at AS DATE), NULL) AS created_at
FROM raw_subscriptions AS r
