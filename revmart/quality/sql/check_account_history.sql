-- Versions that do not start on the day after their predecessors end.
SELECT
    v.account_key, v.account_id, v.valid_from, max(earlier.valid_to_effective) AS covered_to,
    IF(v.valid_from <= covered_to, 'overlap', 'gap') AS issue
FROM dim_accounts AS v
JOIN dim_accounts AS earlier USING (account_id)
WHERE earlier.valid_from < v.valid_from OR (earlier.valid_from = v.valid_from AND earlier.account_key < v.account_key)
GROUP BY v.account_key, v.account_id, v.valid_from
HAVING v.valid_from - covered_to != 1
