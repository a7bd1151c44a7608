-- Every step of every live account's climb through live parents, with the accounts visited so far.
WITH RECURSIVE steps (account_id, visited, next_id) AS (
    SELECT account_id, [account_id], parent_account_id FROM current_versions
    UNION ALL
    SELECT steps.account_id, list_append(visited, next_id), above.parent_account_id
    FROM steps
    JOIN current_versions AS above ON above.account_id = next_id
    WHERE NOT list_contains(visited, next_id)
)
SELECT *, visited[-1] AS ancestor_id, CAST(len(visited) - 1 AS INTEGER) AS depth FROM steps
