-- Yearly recurring revenue by the attributes at billing time.
SELECT
    billing_year, segment, industry, sum(mrr_amount_usd) AS total_mrr_usd, sum(arr_amount_usd) AS total_arr_usd,
    count(*) AS subscription_count, count(DISTINCT account_id) AS distinct_account_count
FROM described_charges
GROUP BY ALL
