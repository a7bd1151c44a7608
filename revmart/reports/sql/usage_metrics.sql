-- The usage metrics per month, weekend and reassignment.
SELECT
    year_month, is_weekend, is_reassigned, sum(units_consumed) AS total_units_consumed,
    sum(daily_amount) AS total_usage_revenue, sum(daily_amount_usd) AS total_usage_revenue_usd
FROM fact_usage_daily
LEFT JOIN dim_date ON date_day = usage_date
GROUP BY ALL
