-- The accounts that each role may see by way of a region.
SELECT DISTINCT role_name, account_id
FROM role_region_map
JOIN stg_account_ownership USING (region)
WHERE valid_to IS NULL AND account_id IS NOT NULL
