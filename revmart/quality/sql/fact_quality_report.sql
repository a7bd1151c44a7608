-- The number of findings of each check on the four facts.
WITH null_counts (table_name, column_names, failures) AS (
    SELECT 'fact_subscriptions', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (billing_type, status, created_at))) FROM fact_subscriptions
    ) ON COLUMNS(*))
    UNION ALL SELECT 'fact_usage_daily', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (unit_rate, is_reassigned, created_at))) FROM fact_usage_daily
    ) ON COLUMNS(*))
    UNION ALL SELECT 'fact_services_milestones', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (project_name, milestone_name, created_at)))
        FROM fact_services_milestones
    ) ON COLUMNS(*))
    UNION ALL SELECT 'fact_hierarchy_rollup', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (ancestor_depth, ancestor_level))) FROM fact_hierarchy_rollup
    ) ON COLUMNS(*))
), findings (table_name, check_name, column_names, failures) AS (
    SELECT table_name, 'not_null', column_names, failures FROM null_counts
    UNION ALL SELECT 'fact_subscriptions', 'unique', 'subscription_id', count(*)
        FROM (SELECT 1 FROM fact_subscriptions GROUP BY subscription_id HAVING count(subscription_id) > 1)
    UNION ALL SELECT 'fact_usage_daily', 'unique', 'usage_id', count(*)
        FROM (SELECT 1 FROM fact_usage_daily GROUP BY usage_id HAVING count(usage_id) > 1)
    UNION ALL SELECT 'fact_services_milestones', 'unique', 'milestone_id', count(*)
        FROM (SELECT 1 FROM fact_services_milestones GROUP BY milestone_id HAVING count(milestone_id) > 1)
    UNION ALL SELECT 'fact_subscriptions', 'accepted_values', 'currency', count(DISTINCT currency)
        FROM fact_subscriptions WHERE currency NOT IN ('USD', 'GBP', 'EUR')
    UNION ALL SELECT 'fact_usage_daily', 'accepted_values', 'currency', count(DISTINCT currency)
        FROM fact_usage_daily WHERE currency NOT IN ('USD', 'GBP', 'EUR')
    UNION ALL SELECT 'fact_services_milestones', 'accepted_values', 'currency', count(DISTINCT currency)
        FROM fact_services_milestones WHERE currency NOT IN ('USD', 'GBP', 'EUR')
    UNION ALL SELECT 'fact_subscriptions', 'unique_combination', 'account_id,product_id,billing_month', count(*)
        FROM (SELECT 1 FROM fact_subscriptions GROUP BY account_id, product_id, billing_month HAVING count(*) > 1)
    UNION ALL SELECT 'fact_usage_daily', 'unique_combination', 'api_key_id,usage_date', count(*)
        FROM (SELECT 1 FROM fact_usage_daily GROUP BY api_key_id, usage_date HAVING count(*) > 1)
    UNION ALL SELECT 'fact_hierarchy_rollup', 'unique_combination', 'ancestor_id,billing_month', count(*)
        FROM (SELECT 1 FROM fact_hierarchy_rollup GROUP BY ancestor_id, billing_month HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM findings
