-- The difference, both ways, between due months and billed months.
WITH due AS (
    SELECT account_id, product_id, date_day AS month
    FROM bridge_account_products
    JOIN dim_date ON effective_from <= date_day AND date_day <= effective_to_effective
    WHERE day(date_day) = 1 AND year BETWEEN 2022 AND 2024
        AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_type = 'MARKETPLACE')
), billed AS (
    SELECT account_id, product_id, CAST(date_trunc('month', billing_month) AS DATE) AS month FROM stg_subscriptions
), issues AS (
    SELECT *, 'unbilled' AS issue FROM (FROM due EXCEPT FROM billed)
    UNION ALL
    SELECT *, 'not_due' FROM (FROM billed EXCEPT FROM due)
)
SELECT * FROM issues WHERE COLUMNS(*) IS NOT NULL
