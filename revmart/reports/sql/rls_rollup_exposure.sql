-- The charges under each visible ancestor, split by whether the role may see their own account.
SELECT
    viewer.role_name, ancestor_id,
    count(DISTINCT f.account_id) FILTER (direct.account_id IS NULL) AS hidden_accounts,
    ifnull(sum(mrr_amount_usd), 0) AS rollup_mrr_usd,
    ifnull(sum(mrr_amount_usd) FILTER (direct.account_id IS NOT NULL), 0) AS visible_mrr_usd,
    ifnull(sum(mrr_amount_usd) FILTER (direct.account_id IS NULL), 0) AS hidden_mrr_usd
FROM visible_accounts AS viewer
JOIN dim_account_hierarchy AS h ON h.ancestor_id = viewer.account_id
JOIN fact_subscriptions AS f ON f.account_id = h.account_id
LEFT JOIN visible_accounts AS direct ON direct.role_name = viewer.role_name AND direct.account_id = f.account_id
WHERE viewer.role_name NOT IN ('GLOBAL_ROLE', 'SYSADMIN', 'ACCOUNTADMIN')
GROUP BY viewer.role_name, ancestor_id
HAVING hidden_accounts > 0
