-- The subscription metrics per calendar month.
SELECT
    year_month,
    sum(mrr_amount) AS total_mrr, sum(arr_amount) AS total_arr,
    sum(mrr_amount_usd) AS total_mrr_usd, sum(arr_amount_usd) AS total_arr_usd,
    sum(IF(is_active_account, mrr_amount, 0)) AS active_mrr,
    sum(IF(is_active_account, mrr_amount_usd, 0)) AS active_mrr_usd,
    count(*) AS subscription_count, count(DISTINCT account_id) AS distinct_account_count
FROM described_charges
GROUP BY ALL
