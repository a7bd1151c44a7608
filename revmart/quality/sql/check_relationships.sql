-- Ids used anywhere that the table which defines their kind does not have.
WITH used AS (
    SELECT
        table_name, column_name, replace(column_name, 'parent_', '') AS kind,
        IF(column_name = 'parent_account_id', nullif(trim(raw_value, ' '), ''), raw_value) AS id
    FROM raw_cells
    WHERE column_name IN ('account_id', 'parent_account_id', 'product_id', 'api_key_id')
), defined (kind, id) AS (
    SELECT 'account_id', account_id FROM raw_accounts
    UNION SELECT 'product_id', product_id FROM raw_products
    UNION SELECT 'api_key_id', api_key_id FROM raw_api_keys
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
FROM used
ANTI JOIN defined USING (kind, id)
WHERE id IS NOT NULL
GROUP BY ALL
