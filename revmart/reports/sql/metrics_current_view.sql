-- Yearly recurring revenue by today's attributes.
SELECT
    billing_year, segment_current, industry_current,
    sum(mrr_amount_usd) AS total_mrr_usd, sum(arr_amount_usd) AS total_arr_usd,
    count(*) AS subscription_count, count(DISTINCT account_id) AS distinct_account_count
FROM described_charges
GROUP BY ALL
