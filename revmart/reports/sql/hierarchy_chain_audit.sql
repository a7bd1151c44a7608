-- The last step of each account's climb, and why there is no further one.
SELECT
    account_id, ancestor_id AS top_id, depth AS hops,
    CASE
        WHEN next_id IS NULL THEN IF(ancestor_id IN (SELECT account_id FROM orphan_accounts), 'orphan', 'root')
        WHEN list_contains(visited, next_id) THEN 'cycle'
        WHEN next_id IN (SELECT account_id FROM raw_accounts) THEN 'closed_parent'
        ELSE 'unknown_parent'
    END AS status
FROM account_climbs
QUALIFY depth = max(depth) OVER (PARTITION BY account_id)
