-- Priced readings with their as-of account version, once per key assignment that holds their date.
SELECT
    usage_id, u.api_key_id, u.account_id, account_key, usage_date, units_consumed, unit_rate,
    daily_amount, daily_amount_usd, currency, is_reassigned, created_at
FROM priced_readings AS u
ASOF LEFT JOIN version_starts AS v ON v.account_id = u.account_id AND v.valid_from <= u.usage_date
LEFT JOIN dim_api_keys AS k
    ON k.api_key_id = u.api_key_id AND k.assigned_at <= usage_date AND usage_date <= k.revoked_at_effective
