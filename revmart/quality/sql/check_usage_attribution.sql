-- Readings without a holder of their key, or with another holder than their stamp.
SELECT usage_id, u.api_key_id, usage_date, u.account_id AS usage_account_id, k.account_id AS key_account_id
FROM stg_usage_daily AS u
LEFT JOIN dim_api_keys AS k
    ON k.api_key_id = u.api_key_id AND assigned_at <= usage_date AND usage_date <= revoked_at_effective
WHERE k.account_id IS NULL OR k.account_id != u.account_id
