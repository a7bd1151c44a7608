-- For each relationship of the semantic model, the fact rows that match no dimension row, or several.
WITH relationships (fact_name, fact_column, dimension_name) AS (
    VALUES
        ('fact_subscriptions', 'account_key', 'dim_accounts'),
        ('fact_subscriptions', 'account_id', 'dim_accounts_current'),
        ('fact_subscriptions', 'billing_month', 'dim_date_billing'),
        ('fact_subscriptions', 'created_date', 'dim_date_created'),
        ('fact_usage_daily', 'account_key', 'dim_accounts'),
        ('fact_usage_daily', 'usage_date', 'dim_date_usage'),
        ('fact_services_milestones', 'account_key', 'dim_accounts'),
        ('fact_services_milestones', 'completed_date', 'dim_date_milestone'),
        ('fact_hierarchy_rollup', 'ancestor_id', 'dim_accounts_current'),
        ('fact_hierarchy_rollup', 'billing_month', 'dim_date_billing')
), foreign_keys (fact_name, fact_column, key, usd) AS (
    SELECT
        'fact_usage_daily', unnest(['account_key', 'usage_date']), unnest([account_key::TEXT, usage_date::TEXT]),
        CAST(daily_amount_usd AS DECIMAL(38, 15))
    FROM fact_usage_daily
    UNION ALL SELECT
        'fact_subscriptions', unnest(['account_key', 'account_id', 'billing_month', 'created_date']),
        unnest([account_key::TEXT, account_id, billing_month::TEXT, created_date::TEXT]), mrr_amount_usd
    FROM fact_subscriptions
    UNION ALL SELECT
        'fact_services_milestones', unnest(['account_key', 'completed_date']),
        unnest([account_key::TEXT, completed_date::TEXT]), revenue_amount_usd
    FROM fact_services_milestones
    UNION ALL SELECT
        'fact_hierarchy_rollup', unnest(['ancestor_id', 'billing_month']), unnest([ancestor_id, billing_month::TEXT]),
        CAST(mrr_amount_usd_with_subs AS DECIMAL(38, 15))
    FROM fact_hierarchy_rollup
), primary_keys (dimension_name, key) AS (
    SELECT 'dim_accounts', account_key::TEXT FROM dim_accounts
    UNION ALL SELECT 'dim_accounts_current', account_id FROM dim_accounts_current
    UNION ALL SELECT 'dim_date_' || unnest(['billing', 'created', 'milestone', 'usage']), date_day::TEXT FROM dim_date
), numbered AS (
    SELECT *, row_number() OVER () AS fact_row FROM foreign_keys JOIN relationships USING (fact_name, fact_column)
), joined AS (
    SELECT numbered.*, p.key IS NULL AS is_unmatched, row_number() OVER (PARTITION BY fact_row) AS match_no
    FROM numbered
    LEFT JOIN primary_keys AS p ON p.dimension_name = numbered.dimension_name AND p.key = numbered.key
), repeating AS (
    SELECT dimension_name FROM primary_keys GROUP BY dimension_name HAVING count(key) > count(DISTINCT key)
)
SELECT
    fact_name, fact_column, dimension_name,
    count(*) FILTER (match_no = 1) AS fact_rows,
    count(*) FILTER (is_unmatched) AS unmatched_rows,
    count(*) FILTER (match_no = 2) AS ambiguous_rows,
    coalesce(sum(usd) FILTER (is_unmatched), 0) AS unmatched_usd,
    coalesce(sum(usd) FILTER (match_no > 1), 0) AS overcount_usd,
    dimension_name NOT IN (SELECT dimension_name FROM repeating) AS key_is_unique
FROM relationships
LEFT JOIN joined USING (fact_name, fact_column, dimension_name)
GROUP BY fact_name, fact_column, dimension_name
