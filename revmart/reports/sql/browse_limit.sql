-- The first five account names.
SELECT CAST(row_number() OVER (ORDER BY account_name) AS INTEGER) AS position, account_name
FROM (SELECT DISTINCT account_name FROM stg_accounts WHERE account_name IS NOT NULL)
ORDER BY account_name
LIMIT 5
