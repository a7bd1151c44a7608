-- Each account's change from the month before, sorted into five kinds.
WITH compared AS (
    SELECT account_id, month, previous, mrr, ifnull(mrr, 0) - ifnull(previous, 0) AS change
    FROM account_months
    FULL JOIN (SELECT account_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, mrr AS previous FROM account_months)
        USING (account_id, month)
)
SELECT
    month,
    ifnull(sum(previous), 0) AS opening_usd,
    sum(IF(month = first_month, change, 0)) AS new_usd,
    sum(IF(previous IS NULL AND month > first_month, change, 0)) AS returning_usd,
    sum(IF(mrr > previous, change, 0)) AS expansion_usd,
    sum(IF(mrr < previous, change, 0)) AS contraction_usd,
    sum(IF(mrr IS NULL, change, 0)) AS churn_usd,
    ifnull(sum(mrr), 0) AS closing_usd
FROM compared
JOIN (SELECT account_id, min(month) AS first_month FROM account_months GROUP BY ALL) USING (account_id)
WHERE month <= (SELECT max(month) FROM account_months)
GROUP BY month
