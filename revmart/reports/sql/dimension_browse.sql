-- The combinations of account attributes that exist.
SELECT DISTINCT segment, industry, contract_currency, is_current FROM stg_accounts
