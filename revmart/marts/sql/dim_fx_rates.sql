-- Spot rates into USD as delivered.
SELECT from_currency AS currency, rate_date, rate FROM stg_fx_rates WHERE rate_type = 'SPOT' AND to_currency = 'USD'
