-- Account versions with typed values.
WITH typed AS (
    SELECT
        CAST(r.account_key AS BIGINT) AS account_key,
        account_id,
        trim(r.account_name, ' ') AS account_name,
        segment,
        industry,
        nullif(trim(r.parent_account_id, ' '), '') AS parent_account_id,
        contract_currency,
        IF(r.valid_from SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.valid_from AS DATE), NULL) AS valid_from,
        IF(r.valid_to SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.valid_to AS DATE), NULL) AS valid_to,
        is_current,
        IF(r._source_updated_at SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r._source_updated_at AS DATE), NULL)
            AS source_updated_at,
        IF(r._loaded_at SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r._loaded_at AS DATE), NULL) AS loaded_at
    FROM raw_accounts AS r
)
SELECT * REPLACE (valid_to IS NULL AS is_current) FROM typed
