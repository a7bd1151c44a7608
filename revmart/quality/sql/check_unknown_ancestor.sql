-- Each listed orphan's rows under UNKNOWN, and whether it belongs on the list.
SELECT
    o.account_id,
    (SELECT count(*) FROM dim_account_hierarchy AS h WHERE h.account_id = o.account_id AND ancestor_id = 'UNKNOWN')
        AS unknown_row_count,
    (SELECT count(*) = 1 FROM dim_account_hierarchy AS h WHERE h.account_id = o.account_id AND ancestor_id = 'UNKNOWN')
        AS passed,
    CASE WHEN account_key IS NULL THEN 'not_current' WHEN parent_account_id IS NOT NULL THEN 'has_parent' ELSE 'ok' END
        AS list_status
FROM (SELECT DISTINCT account_id FROM orphan_accounts) AS o
LEFT JOIN current_versions AS c ON c.account_id = o.account_id
