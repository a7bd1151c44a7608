-- Twelve-month net revenue retention by today's segment.
SELECT
    month, segment AS segment_current, count(*) AS base_accounts, sum(base_mrr) AS base_mrr_usd,
    sum(retained_mrr) AS retained_mrr_usd, retained_mrr_usd / nullif(base_mrr_usd, 0) AS nrr
FROM retained_accounts
LEFT JOIN current_versions USING (account_id)
GROUP BY month, segment
