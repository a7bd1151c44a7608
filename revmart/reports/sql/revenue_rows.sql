-- The rows of all three facts, with their own columns and a few common ones.
SELECT *, 'subscription' AS revenue_line, billing_month AS day,
    CAST(mrr_amount AS DECIMAL(38, 9)) AS amount, CAST(mrr_amount_usd AS DECIMAL(38, 15)) AS usd
FROM fact_subscriptions
UNION ALL BY NAME
SELECT *, 'usage' AS revenue_line, usage_date AS day, daily_amount AS amount, daily_amount_usd AS usd
FROM fact_usage_daily
UNION ALL BY NAME
SELECT *, 'services' AS revenue_line, completed_date AS day,
    CAST(revenue_amount AS DECIMAL(38, 9)) AS amount, CAST(revenue_amount_usd AS DECIMAL(38, 15)) AS usd
FROM fact_services_milestones
