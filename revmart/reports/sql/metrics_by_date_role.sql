-- Recurring revenue by signing quarter and billing quarter.
SELECT
    signed.year AS created_year, signed.quarter AS created_quarter, billing_year, billing_quarter,
    sum(mrr_amount_usd) AS total_mrr_usd,
    count(*) AS subscription_count, count(DISTINCT account_id) AS distinct_account_count
FROM described_charges
LEFT JOIN dim_date AS signed ON signed.date_day = created_date
GROUP BY ALL
