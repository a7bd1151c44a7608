-- Every ownership row, with a closed range.
SELECT * EXCLUDE (is_current), ifnull(valid_to, DATE '9999-12-31') AS valid_to_effective, is_current
FROM stg_account_ownership
