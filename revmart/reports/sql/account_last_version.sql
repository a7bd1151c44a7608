-- Each account's last version, with a summary of its segments.
WITH ordered AS (
    SELECT *, row_number() OVER by_age AS version_no, lag(segment) OVER by_age AS previous_segment
    FROM stg_accounts
    WHERE account_id IS NOT NULL
    WINDOW by_age AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST, account_key)
)
SELECT
    account_id,
    last(COLUMNS(['account_key', 'segment', 'valid_from', 'valid_to']) ORDER BY version_no),
    first(ordered.segment ORDER BY version_no) AS first_segment,
    count(*) AS version_count,
    count(*) FILTER (version_no > 1 AND ordered.segment IS DISTINCT FROM previous_segment) AS segment_changes
FROM ordered
GROUP BY account_id
