-- The number of findings of each staging check.
WITH grains (table_name, column_names) AS (VALUES
    ('raw_accounts', 'account_id,valid_from'),
    ('raw_account_ownership', 'account_id,valid_from'),
    ('raw_api_keys', 'api_key_id,assigned_at'),
    ('raw_fx_rates', 'rate_date,from_currency,to_currency,rate_type'),
    ('raw_subscriptions', 'account_id,product_id,billing_month')
), findings (table_name, check_name, column_names, found) AS (
    SELECT table_name, 'not_null', column_name, listed.table_name
    FROM required_columns LEFT JOIN check_not_null AS listed USING (table_name, column_name)
    UNION ALL
    SELECT table_name, 'unique', column_name, listed.table_name
    FROM required_columns LEFT JOIN check_unique AS listed USING (table_name, column_name) WHERE is_id
    UNION ALL
    SELECT table_name, 'accepted_values', column_name, listed.table_name
    FROM coded_columns LEFT JOIN check_accepted_values AS listed USING (table_name, column_name)
    UNION ALL
    SELECT table_name, 'unique_combination', column_names, listed.table_name
    FROM grains LEFT JOIN check_unique_combination AS listed USING (table_name)
)
SELECT table_name, check_name, column_names, count(found) AS failures, failures = 0 AS passed
FROM findings
GROUP BY table_name, check_name, column_names
