-- The flat total beside what the rollup's roots, and all its rows, add up to.
SELECT
    billing_month,
    ifnull(sum(mrr_amount_usd), 0) AS flat_mrr_usd,
    ifnull(sum(mrr_amount_usd_with_subs) FILTER (is_root_ancestor), 0) AS root_mrr_usd,
    ifnull(sum(mrr_amount_usd_with_subs), 0) AS all_ancestors_mrr_usd,
    flat_mrr_usd - root_mrr_usd AS gap_usd
FROM (SELECT * FROM fact_subscriptions UNION ALL BY NAME SELECT * FROM fact_hierarchy_rollup)
GROUP BY billing_month
