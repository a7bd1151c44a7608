-- The rollup over the pairs in which the EMEA role may see both the account and the ancestor.
WITH own AS (SELECT account_id FROM visible_accounts WHERE role_name = 'EMEA_ROLE')
SELECT
    ancestor_id, billing_month,
    sum(mrr_amount) AS mrr_amount_with_subs, sum(mrr_amount_usd) AS mrr_amount_usd_with_subs,
    sum(arr_amount) AS arr_amount_with_subs, sum(arr_amount_usd) AS arr_amount_usd_with_subs,
    count(DISTINCT account_id) AS subsidiary_count,
    0 AS ancestor_depth, is_root AS is_root_ancestor, hops AS ancestor_level
FROM fact_subscriptions
JOIN own USING (account_id)
JOIN dim_account_hierarchy USING (account_id)
JOIN (SELECT account_id AS ancestor_id, hops FROM hierarchy_chain_audit JOIN own USING (account_id)) USING (ancestor_id)
GROUP BY ancestor_id, billing_month, is_root, hops
