-- The one open version that counts for each live account.
SELECT *
FROM stg_accounts
WHERE valid_to IS NULL AND account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY valid_from DESC NULLS LAST, account_key DESC) = 1
