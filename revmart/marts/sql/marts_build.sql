-- The size of every mart, and the USD total of every fact.
WITH measured (mart_name, kind, row_count, total_usd) AS (
    SELECT 'fact_usage_daily', 'table', count(*), sum(daily_amount_usd) FROM fact_usage_daily
    UNION ALL SELECT 'fact_subscriptions', 'table', count(*), sum(CAST(mrr_amount_usd AS DECIMAL(38, 15)))
        FROM fact_subscriptions
    UNION ALL SELECT 'fact_services_milestones', 'table', count(*), sum(CAST(revenue_amount_usd AS DECIMAL(38, 15)))
        FROM fact_services_milestones
    UNION ALL SELECT 'fact_hierarchy_rollup', 'table', count(*), sum(CAST(mrr_amount_usd_with_subs AS DECIMAL(38, 15)))
        FROM fact_hierarchy_rollup
    UNION ALL SELECT 'dim_accounts', 'table', count(*), NULL FROM dim_accounts
    UNION ALL SELECT 'dim_account_hierarchy', 'table', count(*), NULL FROM dim_account_hierarchy
    UNION ALL SELECT 'dim_account_ownership', 'table', count(*), NULL FROM dim_account_ownership
    UNION ALL SELECT 'dim_api_keys', 'table', count(*), NULL FROM dim_api_keys
    UNION ALL SELECT 'dim_products', 'table', count(*), NULL FROM dim_products
    UNION ALL SELECT 'bridge_account_products', 'table', count(*), NULL FROM bridge_account_products
    UNION ALL SELECT 'dim_date', 'table', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_fx_rates', 'table', count(*), NULL FROM dim_fx_rates
    UNION ALL SELECT 'dim_fx_rates_filled', 'table', count(*), NULL FROM dim_fx_rates_filled
    UNION ALL SELECT 'dim_accounts_current', 'view', count(*), NULL FROM dim_accounts_current
    UNION ALL SELECT 'dim_date_' || unnest(['billing', 'created', 'milestone', 'usage']), 'view', count(*), NULL
        FROM dim_date
)
SELECT * FROM measured
