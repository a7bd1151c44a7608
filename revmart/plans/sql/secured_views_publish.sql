-- What a global, a regional and an unmapped role see of each fact.
WITH fact_rows (fact_name, account_id, usd) AS (
    SELECT 'fact_usage_daily', account_id, CAST(daily_amount_usd AS DECIMAL(38, 15)) FROM fact_usage_daily
    UNION ALL SELECT 'fact_subscriptions', account_id, mrr_amount_usd FROM fact_subscriptions
    UNION ALL SELECT 'fact_services_milestones', account_id, revenue_amount_usd FROM fact_services_milestones
    UNION ALL SELECT 'fact_hierarchy_rollup', ancestor_id, CAST(mrr_amount_usd_with_subs AS DECIMAL(38, 15))
        FROM fact_hierarchy_rollup
), seen AS (
    SELECT 'GLOBAL_ROLE' AS role_name, * FROM fact_rows
    UNION ALL
    SELECT role_name, fact_rows.* FROM fact_rows JOIN visible_accounts USING (account_id)
    WHERE role_name != 'GLOBAL_ROLE'
), asked AS (
    SELECT
        role_name,
        unnest(['fact_subscriptions', 'fact_usage_daily', 'fact_services_milestones', 'fact_hierarchy_rollup'])
            AS fact_name
    FROM (VALUES ('GLOBAL_ROLE'), ('EMEA_ROLE'), ('NOROLE')) AS roles (role_name)
)
SELECT
    role_name, fact_name, count(seen.fact_name) AS row_count, count(DISTINCT account_id) AS account_count,
    sum(usd) AS total_usd
FROM asked
LEFT JOIN seen USING (role_name, fact_name)
GROUP BY role_name, fact_name
