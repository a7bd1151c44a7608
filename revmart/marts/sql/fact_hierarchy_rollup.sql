-- Every charge credited to each ancestor of its account.
SELECT
    ancestor_id, billing_month,
    sum(mrr_amount) AS mrr_amount_with_subs,
    sum(mrr_amount_usd) AS mrr_amount_usd_with_subs,
    sum(arr_amount) AS arr_amount_with_subs,
    sum(arr_amount_usd) AS arr_amount_usd_with_subs,
    count(DISTINCT account_id) AS subsidiary_count,
    IF(ancestor_id = 'UNKNOWN', NULL, 0) AS ancestor_depth,
    is_root AS is_root_ancestor,
    ancestor_level
FROM fact_subscriptions
JOIN dim_account_hierarchy USING (account_id)
LEFT JOIN (SELECT account_id AS ancestor_id, max(depth) AS ancestor_level FROM account_climbs GROUP BY account_id)
    USING (ancestor_id)
GROUP BY ancestor_id, billing_month, is_root, ancestor_level
