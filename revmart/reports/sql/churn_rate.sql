-- The share of last month's billed accounts that are not billed this month.
WITH expected AS (SELECT account_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month FROM account_months)
SELECT
    month, count(*) AS base_accounts, count(*) - count(mrr) AS churned_accounts,
    churned_accounts / base_accounts AS churn_rate
FROM expected
LEFT JOIN account_months USING (account_id, month)
WHERE month <= (SELECT max(month) FROM account_months)
GROUP BY month
