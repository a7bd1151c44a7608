-- The share of MRR from accounts that are live today.
SELECT
    billing_month, segment,
    sum(mrr_amount) AS total_mrr,
    sum(IF(is_active_account, mrr_amount, 0)) AS active_mrr,
    active_mrr / nullif(total_mrr, 0) AS active_ratio,
    sum(IF(is_active_account, mrr_amount_usd, 0)) / nullif(sum(mrr_amount_usd), 0) AS active_ratio_usd
FROM described_charges
GROUP BY billing_month, segment
