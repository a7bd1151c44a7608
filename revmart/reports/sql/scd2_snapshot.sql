-- The versions in force at the end of each business year.
SELECT
    snapshot_date, account_key, account_id, account_name, segment, industry, parent_account_id, contract_currency,
    valid_from, valid_to_effective
FROM (VALUES (DATE '2022-12-31'), (DATE '2023-12-31'), (DATE '2024-12-31')) AS days (snapshot_date)
JOIN dim_accounts ON valid_from <= snapshot_date AND snapshot_date <= valid_to_effective
