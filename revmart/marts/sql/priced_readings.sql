-- Each meter reading once, priced in its own currency and in USD.
SELECT
    u.*,
    CAST(CAST(units_consumed AS DECIMAL(19, 4)) * unit_rate AS DECIMAL(23, 9)) AS daily_amount,
    CAST(daily_amount * CAST(ifnull(rate, 1) AS DECIMAL(10, 6)) AS DECIMAL(34, 15)) AS daily_amount_usd
FROM (SELECT DISTINCT ON (usage_id) * FROM stg_usage_daily) AS u
LEFT JOIN dim_fx_rates_filled AS r ON r.currency = u.currency AND r.rate_date = u.usage_date
