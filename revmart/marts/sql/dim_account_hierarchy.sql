-- Account-ancestor pairs, with listed orphans also under UNKNOWN.
WITH pairs AS (
    SELECT
        account_id, ancestor_id, depth, depth = 0 AS is_self,
        next_id IS NULL AND ancestor_id NOT IN (SELECT account_id FROM orphan_accounts) AS is_root,
        array_to_string(list_reverse(visited), '/') AS path_string
    FROM account_climbs
    UNION
    SELECT account_id, 'UNKNOWN', 1, false, true, concat('UNKNOWN/', account_id) FROM orphan_accounts
)
SELECT *, arg_min(path_string, (-depth, ancestor_id)) OVER (PARTITION BY account_id) AS full_path_string
FROM pairs
