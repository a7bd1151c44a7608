-- Usage credited to each product that its account held that day.
WITH held AS (
    SELECT DISTINCT u.account_id, usage_date, product_id
    FROM stg_usage_daily AS u
    JOIN bridge_account_products AS b
        ON b.account_id = u.account_id AND effective_from <= usage_date AND usage_date <= effective_to_effective
    WHERE product_id IS NOT NULL
)
SELECT
    product_id, segment, CAST(date_trunc('month', usage_date) AS DATE) AS usage_month, product_name, product_type,
    count(*) AS usage_rows, count(DISTINCT u.account_id) AS account_count, sum(daily_amount_usd) AS usage_usd
FROM fact_usage_daily AS u
LEFT JOIN held USING (account_id, usage_date)
LEFT JOIN stg_accounts USING (account_key)
LEFT JOIN stg_products USING (product_id)
GROUP BY ALL
