-- Every account version, with a closed range and a flag for late arrival.
SELECT
    * EXCLUDE (is_current, source_updated_at, loaded_at),
    ifnull(valid_to, DATE '9999-12-31') AS valid_to_effective,
    is_current, source_updated_at, loaded_at,
    loaded_at > source_updated_at AS is_backdated
FROM stg_accounts
