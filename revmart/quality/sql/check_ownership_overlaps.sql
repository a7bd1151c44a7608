-- Pairs of an account's ownership rows in which each starts strictly before the other ends.
WITH spans AS (SELECT account_id, ownership_id, valid_from, valid_to_effective FROM dim_account_ownership)
SELECT account_id, ownership_a, ownership_b, a_valid_from, a_valid_to, b_valid_from, b_valid_to
FROM spans AS one (account_id, ownership_a, a_valid_from, a_valid_to)
JOIN spans AS other (account_id, ownership_b, b_valid_from, b_valid_to) USING (account_id)
WHERE ownership_a < ownership_b AND a_valid_from < b_valid_to AND b_valid_from < a_valid_to
