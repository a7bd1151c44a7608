-- For each business day and foreign currency, the newest spot rate published on or before it.
SELECT
    c.date_day AS rate_date,
    r.from_currency AS currency,
    arg_max(r.rate, (r.rate_date, r.rate_id)) AS rate,
    max(r.rate_date) < c.date_day AS is_gap_filled
FROM dim_date AS c
JOIN stg_fx_rates AS r ON r.rate_date <= c.date_day
WHERE r.rate_type = 'SPOT' AND r.to_currency = 'USD' AND r.from_currency IN ('GBP', 'EUR') AND r.rate IS NOT NULL
    AND r.rate_date >= DATE '2022-01-01' AND c.date_day <= DATE '2024-12-31'
GROUP BY c.date_day, r.from_currency
