-- Grain combinations that repeat.
WITH grains (table_name, parts) AS (
    SELECT 'raw_accounts', [account_id, valid_from::VARCHAR] FROM stg_accounts
    UNION ALL SELECT 'raw_account_ownership', [account_id, valid_from::VARCHAR] FROM stg_account_ownership
    UNION ALL SELECT 'raw_api_keys', [api_key_id, assigned_at::VARCHAR] FROM stg_api_keys
    UNION ALL SELECT 'raw_account_products', [account_id, product_id, start_date::VARCHAR] FROM stg_account_products
    UNION ALL SELECT 'raw_fx_rates', [rate_date::VARCHAR, from_currency, to_currency, rate_type] FROM stg_fx_rates
    UNION ALL SELECT 'raw_subscriptions', [account_id, product_id, billing_month::VARCHAR] FROM stg_subscriptions
    UNION ALL SELECT 'raw_usage_daily', [api_key_id, usage_date::VARCHAR] FROM stg_usage_daily
)
SELECT table_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3, parts[4] AS key_4, count(*) AS row_count
FROM grains
GROUP BY ALL
HAVING row_count > 1
