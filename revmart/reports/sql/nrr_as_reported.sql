-- Twelve-month net revenue retention by the segment in the base month.
SELECT
    month, segment, count(*) AS base_accounts, sum(base_mrr) AS base_mrr_usd, sum(retained_mrr) AS retained_mrr_usd,
    retained_mrr_usd / nullif(base_mrr_usd, 0) AS nrr
FROM retained_accounts AS r
ASOF LEFT JOIN version_starts AS v ON v.account_id = r.account_id AND v.valid_from <= r.base_month
GROUP BY month, segment
