-- Each charge with every account version that holds its billing date, and its USD amounts.
WITH rated AS (
    SELECT s.*, CAST(ifnull(
        (SELECT rate FROM dim_fx_rates_filled AS r WHERE r.currency = s.currency AND r.rate_date = s.billing_month), 1
    ) AS DECIMAL(19, 6)) AS rate
    FROM stg_subscriptions AS s
)
SELECT
    subscription_id, rated.account_id, account_key, product_id, billing_month, mrr_amount,
    CAST(12 * mrr_amount AS DECIMAL(15, 2)) AS arr_amount,
    CAST(rate * mrr_amount AS DECIMAL(23, 8)) AS mrr_amount_usd,
    CAST(rate * arr_amount AS DECIMAL(26, 8)) AS arr_amount_usd,
    currency, billing_type, status, created_at, created_at AS created_date,
    ifnull(rated.account_id IN (SELECT account_id FROM current_versions), false) AS is_active_account
FROM rated
LEFT JOIN dim_accounts AS v
    ON v.account_id = rated.account_id AND v.valid_from <= billing_month AND billing_month <= v.valid_to_effective
