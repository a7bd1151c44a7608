-- Each billed account-month beside the same account's MRR twelve months later, as far as billing goes.
SELECT
    base.account_id, base.month AS base_month, CAST(base.month + INTERVAL 12 MONTH AS DATE) AS month,
    base.mrr AS base_mrr, ifnull(later.mrr, 0) AS retained_mrr
FROM account_months AS base
LEFT JOIN account_months AS later ON later.account_id = base.account_id AND later.month = base.month + INTERVAL 12 MONTH
WHERE base.month + INTERVAL 12 MONTH <= (SELECT max(month) FROM account_months)
