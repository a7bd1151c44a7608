-- The usage that the EMEA role may see.
SELECT usage_id, api_key_id, account_id, usage_date, units_consumed, daily_amount_usd
FROM fact_usage_daily
WHERE account_id IN (SELECT account_id FROM visible_accounts WHERE role_name = 'EMEA_ROLE')
