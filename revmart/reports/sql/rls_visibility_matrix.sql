-- What each role sees of the subscription fact.
WITH bypass AS (
    SELECT unnest(['GLOBAL_ROLE', 'SYSADMIN', 'ACCOUNTADMIN']) AS role_name
), seen AS (
    SELECT role_name, f.* FROM fact_subscriptions AS f JOIN visible_accounts USING (account_id)
    ANTI JOIN bypass USING (role_name)
    UNION ALL
    SELECT unnest((SELECT list(role_name) FROM bypass)), * FROM fact_subscriptions
)
SELECT
    role_name, role_name IN (SELECT role_name FROM bypass) AS is_bypass,
    count(subscription_id) AS subscription_count, count(DISTINCT account_id) AS distinct_account_count,
    sum(mrr_amount) AS total_mrr, sum(mrr_amount_usd) AS total_mrr_usd
FROM (SELECT role_name FROM role_region_map UNION SELECT role_name FROM bypass UNION SELECT 'NOROLE')
LEFT JOIN seen USING (role_name)
GROUP BY role_name
