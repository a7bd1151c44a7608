-- A separate climb for every account on every billing date.
WITH RECURSIVE states AS (
    SELECT billing_month, account_id, parent_account_id
    FROM (SELECT DISTINCT billing_month FROM stg_subscriptions)
    JOIN dim_accounts ON valid_from <= billing_month AND billing_month <= valid_to_effective
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY billing_month, account_id ORDER BY valid_from DESC, account_key DESC) = 1
), steps (billing_month, account_id, visited, next_id) AS (
    SELECT billing_month, account_id, [account_id], parent_account_id FROM states
    UNION ALL
    SELECT steps.billing_month, steps.account_id, list_append(visited, next_id), above.parent_account_id
    FROM steps
    JOIN states AS above ON above.account_id = next_id AND above.billing_month = steps.billing_month
    WHERE NOT list_contains(visited, next_id)
)
SELECT
    visited[-1] AS ancestor_id, billing_month, sum(mrr_amount_usd) AS mrr_amount_usd_with_subs,
    count(DISTINCT account_id) AS subsidiary_count, CAST(max(len(visited)) - 1 AS INTEGER) AS max_depth
FROM fact_subscriptions
JOIN steps USING (account_id, billing_month)
GROUP BY ALL
