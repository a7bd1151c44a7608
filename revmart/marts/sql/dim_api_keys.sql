-- Every key assignment, with a closed range.
SELECT
    * EXCLUDE (is_active, is_reassigned),
    ifnull(revoked_at, DATE '9999-12-31') AS revoked_at_effective, is_active, is_reassigned
FROM stg_api_keys
