-- Billed accounts without an open ownership row.
SELECT
    account_id, is_active_account,
    ifnull(account_id IN (SELECT account_id FROM stg_account_ownership), false) AS ever_owned,
    max(billing_month) AS last_billing_month, sum(mrr_amount_usd) AS total_mrr_usd
FROM fact_subscriptions
ANTI JOIN (SELECT account_id FROM stg_account_ownership WHERE valid_to IS NULL) USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY account_id, is_active_account
