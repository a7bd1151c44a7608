-- USD MRR per year by the segment then and now.
SELECT
    billing_year, segment, segment_current, sum(mrr_amount_usd) AS total_mrr_usd,
    count(*) AS subscription_count, count(DISTINCT account_id) AS distinct_account_count
FROM described_charges
GROUP BY ALL
