-- USD MRR per account and billed calendar month.
SELECT account_id, CAST(date_trunc('month', billing_month) AS DATE) AS month, ifnull(sum(mrr_amount_usd), 0) AS mrr
FROM fact_subscriptions
WHERE account_id IS NOT NULL AND billing_month IS NOT NULL
GROUP BY ALL
