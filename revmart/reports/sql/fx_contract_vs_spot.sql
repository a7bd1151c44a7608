-- Recurring revenue at the spot rate and at the contract rate of its signing day.
WITH locked AS (
    SELECT from_currency AS currency, rate_date AS created_date, arg_max(rate, rate_id) AS rate
    FROM stg_fx_rates
    WHERE rate_type = 'CONTRACT' AND to_currency = 'USD' AND rate IS NOT NULL
    GROUP BY ALL
)
SELECT
    billing_month, currency, count(*) AS row_count, count(*) - count(rate) AS rows_without_contract_rate,
    ifnull(sum(mrr_amount_usd), 0) AS spot_usd,
    ifnull(sum(mrr_amount * CAST(ifnull(rate, 1) AS DECIMAL(19, 6))), 0) AS contract_usd,
    spot_usd - contract_usd AS difference_usd
FROM fact_subscriptions
LEFT JOIN locked USING (currency, created_date)
GROUP BY billing_month, currency
