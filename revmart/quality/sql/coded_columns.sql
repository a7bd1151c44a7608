-- The raw columns with a list of accepted values.
SELECT * FROM (VALUES
    ('raw_accounts', 'segment', ['SMB', 'Mid-Market', 'Enterprise']),
    ('raw_accounts', 'contract_currency', ['USD', 'GBP', 'EUR']),
    ('raw_products', 'product_type', ['CORE', 'ADD_ON', 'MARKETPLACE']),
    ('raw_account_ownership', 'owner_type', ['REP', 'REGIONAL_MANAGER', 'GLOBAL']),
    ('raw_account_ownership', 'region', ['North America', 'EMEA', 'APAC', 'LATAM']),
    ('raw_fx_rates', 'from_currency', ['GBP', 'EUR']),
    ('raw_fx_rates', 'to_currency', ['USD']),
    ('raw_fx_rates', 'rate_type', ['SPOT', 'CONTRACT']),
    ('raw_subscriptions', 'currency', ['USD', 'GBP', 'EUR']),
    ('raw_subscriptions', 'billing_type', ['MONTHLY', 'ANNUAL']),
    ('raw_usage_daily', 'currency', ['USD', 'GBP', 'EUR']),
    ('raw_services_milestones', 'currency', ['USD', 'GBP', 'EUR'])
) AS coded (table_name, column_name, accepted)
