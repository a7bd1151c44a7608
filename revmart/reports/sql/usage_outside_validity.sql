-- Readings on days that no version of their account holds.
WITH placed AS (
    SELECT
        u.usage_id, u.account_id, api_key_id, usage_date, units_consumed,
        count(valid_from) AS versions,
        count(*) FILTER (valid_from > usage_date) AS later_versions,
        count(*) FILTER (valid_from <= usage_date AND usage_date <= valid_to_effective) AS holding_versions
    FROM (SELECT DISTINCT * FROM stg_usage_daily WHERE account_id IS NOT NULL AND usage_date IS NOT NULL) AS u
    LEFT JOIN dim_accounts USING (account_id)
    GROUP BY ALL
)
SELECT
    account_id,
    CASE WHEN versions = 0 THEN 'no_version' WHEN later_versions = versions THEN 'before_start'
        WHEN later_versions = 0 THEN 'after_end' ELSE 'in_gap' END AS reason,
    count(*) AS usage_rows, count(DISTINCT api_key_id) AS key_count,
    min(usage_date) AS first_date, max(usage_date) AS last_date, sum(units_consumed) AS units
FROM placed
WHERE holding_versions = 0
GROUP BY ALL
