-- Key assignments with typed values.
WITH typed AS (
    SELECT
        api_key_id,
        api_key_hash,
        account_id,
        IF(r.assigned_at SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.assigned_at AS DATE), NULL) AS assigned_at,
        IF(r.revoked_at SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.revoked_at AS DATE), NULL) AS revoked_at,
        is_active,
        lower(r._reassigned) IN ('true', 't', 'yes', 'y', '1') AS is_reassigned
    FROM raw_api_keys AS r
)
SELECT * REPLACE (revoked_at IS NULL AS is_active) FROM typed
