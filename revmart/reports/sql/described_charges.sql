-- Subscription rows with their attributes then and now, and their billing calendar.
SELECT
    f.*, v.segment, v.industry, c.segment AS segment_current, c.industry AS industry_current,
    d.year AS billing_year, d.quarter AS billing_quarter, d.year_month,
    CAST(date_trunc('month', f.billing_month) AS DATE) AS month
FROM fact_subscriptions AS f
LEFT JOIN stg_accounts AS v ON v.account_key = f.account_key
LEFT JOIN current_versions AS c ON c.account_id = f.account_id
LEFT JOIN dim_date AS d ON d.date_day = f.billing_month
