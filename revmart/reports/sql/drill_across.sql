-- Metrics of the three facts per segment and industry.
SELECT
    segment, industry,
    sum(mrr_amount_usd) AS total_mrr_usd, nullif(count(subscription_id), 0) AS subscription_count,
    sum(units_consumed) AS total_units_consumed, sum(daily_amount_usd) AS total_usage_revenue_usd,
    sum(revenue_amount_usd) AS total_services_revenue_usd, nullif(count(milestone_id), 0) AS milestone_count
FROM revenue_rows
LEFT JOIN stg_accounts USING (account_key)
GROUP BY ALL
