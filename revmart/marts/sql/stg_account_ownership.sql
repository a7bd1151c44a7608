-- Ownership rows with typed values.
WITH typed AS (
    SELECT
        ownership_id,
        account_id,
        trim(r.owner_name, ' ') AS owner_name,
        owner_type,
        region,
        IF(r.valid_from SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.valid_from AS DATE), NULL) AS valid_from,
        IF(r.valid_to SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.valid_to AS DATE), NULL) AS valid_to,
        is_current
    FROM raw_account_ownership AS r
)
SELECT * REPLACE (valid_to IS NULL AS is_current) FROM typed
