-- All open account versions.
SELECT
    account_key, account_id, account_name, parent_account_id,
    COLUMNS('^(segment|industry|contract_currency)$') AS '\1_current',
    valid_from, valid_to_effective, is_current, is_backdated, loaded_at
FROM dim_accounts
WHERE valid_to IS NULL
