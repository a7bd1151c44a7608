-- The raw columns that must not be null once typed. The first of each table is its id, except for keys.
SELECT table_name, unnest(names) AS column_name, unnest(names) = names[1] AND table_name != 'raw_api_keys' AS is_id
FROM (VALUES
    ('raw_accounts', ['account_key', 'account_id', 'segment', 'contract_currency', 'valid_from', 'is_current']),
    ('raw_products', ['product_id', 'product_type', 'base_mrr_usd']),
    ('raw_account_ownership', ['ownership_id', 'account_id', 'owner_type', 'region', 'valid_from']),
    ('raw_api_keys', ['api_key_id', 'account_id', 'assigned_at']),
    ('raw_account_products', ['bridge_id', 'account_id', 'product_id']),
    ('raw_fx_rates', ['rate_id', 'rate_date', 'from_currency', 'to_currency', 'rate_type', 'rate']),
    ('raw_subscriptions', ['subscription_id', 'account_id', 'product_id', 'billing_month', 'mrr_amount', 'currency']),
    ('raw_usage_daily', ['usage_id', 'api_key_id', 'account_id', 'usage_date', 'units_consumed', 'currency']),
    ('raw_services_milestones', ['milestone_id', 'account_id', 'completed_date', 'revenue_amount', 'currency'])
) AS required (table_name, names)
