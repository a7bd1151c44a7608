-- Metrics of three facts for the larger accounts that the Americas role may see.
SELECT
    industry, contract_currency,
    sum(arr_amount_usd) AS total_arr_usd,
    nullif(count(DISTINCT r.account_id) FILTER (revenue_line = 'subscription'), 0) AS distinct_account_count,
    sum(units_consumed) AS total_units_consumed,
    nullif(count(milestone_id), 0) AS milestone_count
FROM revenue_rows AS r
JOIN stg_accounts USING (account_key)
WHERE segment IN ('Enterprise', 'Mid-Market')
    AND r.account_id IN (SELECT account_id FROM visible_accounts WHERE role_name = 'AMERICAS_ROLE')
GROUP BY ALL
