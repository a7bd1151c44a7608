-- Accounts and MRR of each monthly cohort over time.
WITH members AS (
    SELECT account_id, min(month) AS cohort_month, arg_min(mrr, month) AS first_mrr FROM account_months GROUP BY ALL
), cohorts AS (
    SELECT cohort_month, count(*) AS cohort_size, sum(first_mrr) AS cohort_mrr FROM members GROUP BY ALL
)
SELECT
    cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
    count(*) AS billed_accounts, sum(mrr) AS mrr_usd,
    billed_accounts / cohort_size AS account_retention, mrr_usd / nullif(cohort_mrr, 0) AS mrr_retention
FROM account_months
JOIN members USING (account_id)
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, cohort_size, cohort_mrr
