-- Summed account counts of finer groups against the count for the whole year.
WITH billed AS (
    SELECT CAST(year(billing_month) AS INTEGER) AS billing_year, account_id, month, product_id, segment
    FROM described_charges
    WHERE account_id IS NOT NULL AND billing_month IS NOT NULL
), fine (billing_year, fine_grain, accounts) AS (
    SELECT billing_year, 'month', count(DISTINCT account_id) FROM billed GROUP BY billing_year, month
    UNION ALL SELECT billing_year, 'product', count(DISTINCT account_id) FROM billed GROUP BY billing_year, product_id
    UNION ALL SELECT billing_year, 'segment', count(DISTINCT account_id) FROM billed GROUP BY billing_year, segment
)
SELECT
    billing_year, fine_grain, count(*) AS group_count, CAST(sum(accounts) AS BIGINT) AS naive_accounts,
    correct_accounts, naive_accounts / correct_accounts AS overcount_ratio
FROM fine
JOIN (SELECT billing_year, count(DISTINCT account_id) AS correct_accounts FROM billed GROUP BY ALL) USING (billing_year)
GROUP BY billing_year, fine_grain, correct_accounts
