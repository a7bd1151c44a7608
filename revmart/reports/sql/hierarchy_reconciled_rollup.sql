-- Every charge credited to its real ancestors, and to UNKNOWN unless one of them is a true root.
WITH credits AS (
    SELECT ancestor_id, is_root, f.*
    FROM fact_subscriptions AS f
    JOIN dim_account_hierarchy USING (account_id)
    WHERE ancestor_id != 'UNKNOWN'
    UNION ALL
    SELECT 'UNKNOWN', true, *
    FROM fact_subscriptions
    ANTI JOIN (SELECT account_id FROM hierarchy_chain_audit WHERE status = 'root') USING (account_id)
)
SELECT
    ancestor_id, billing_month, sum(mrr_amount_usd) AS mrr_amount_usd_with_subs,
    count(DISTINCT account_id) AS subsidiary_count, is_root AS is_root_ancestor
FROM credits
GROUP BY ALL
