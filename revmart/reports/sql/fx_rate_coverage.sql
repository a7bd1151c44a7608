-- Revenue by where its exchange rate came from.
SELECT
    revenue_line, e.currency,
    CASE WHEN e.currency = 'USD' THEN 'usd' WHEN rate IS NULL THEN 'missing'
        WHEN is_gap_filled THEN 'filled' ELSE 'published' END AS rate_source,
    count(*) AS row_count, sum(amount) AS amount, sum(usd) AS amount_usd
FROM revenue_rows AS e
LEFT JOIN dim_fx_rates_filled AS r ON r.currency = e.currency AND r.rate_date = e.day
GROUP BY ALL
