-- The version that counts for each account and start date: the right side of an as-of join.
SELECT *
FROM stg_accounts
WHERE valid_from IS NOT NULL AND account_id IS NOT NULL
QUALIFY account_key = max(account_key) OVER (PARTITION BY account_id, valid_from)
