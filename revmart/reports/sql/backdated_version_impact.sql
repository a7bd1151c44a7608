-- Charges billed under a version before it was loaded.
SELECT
    v.account_key, v.account_id, segment, CAST(loaded_at - source_updated_at AS INTEGER) AS days_late,
    count(subscription_id) AS affected_rows, ifnull(sum(mrr_amount_usd), 0) AS affected_mrr_usd
FROM dim_accounts AS v
LEFT JOIN fact_subscriptions AS f ON f.account_key = v.account_key AND billing_month < loaded_at
WHERE is_backdated
GROUP BY ALL
