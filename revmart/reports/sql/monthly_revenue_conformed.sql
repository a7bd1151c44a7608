-- The three revenue lines per account and month.
SELECT
    account_id, CAST(date_trunc('month', day) AS DATE) AS month,
    ifnull(sum(mrr_amount_usd), 0) AS subscription_usd, ifnull(sum(daily_amount_usd), 0) AS usage_usd,
    ifnull(sum(revenue_amount_usd), 0) AS services_usd, ifnull(sum(usd), 0) AS total_usd
FROM revenue_rows
GROUP BY ALL
