-- The number of carried-forward rates, unless it is the expected one.
SELECT *
FROM (SELECT count(*) FILTER (is_gap_filled) AS gap_filled_count, 3::BIGINT AS expected_count FROM dim_fx_rates_filled)
WHERE gap_filled_count != expected_count
