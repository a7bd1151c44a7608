-- Three views of each holder's usage of a key that changed hands.
WITH holders AS (
    SELECT DISTINCT api_key_id, account_id
    FROM dim_api_keys
    WHERE account_id IS NOT NULL
    QUALIFY count(DISTINCT account_id) OVER (PARTITION BY api_key_id) > 1
), readings AS (
    SELECT h.*, units_consumed, u.account_id = h.account_id AS is_stamped, EXISTS (
        SELECT 1 FROM dim_api_keys AS k
        WHERE k.api_key_id = h.api_key_id AND k.account_id = h.account_id
            AND assigned_at <= usage_date AND usage_date <= revoked_at_effective
    ) AS is_held
    FROM holders AS h
    LEFT JOIN (SELECT DISTINCT * FROM stg_usage_daily) AS u USING (api_key_id)
)
SELECT
    api_key_id, account_id,
    ifnull(sum(units_consumed) FILTER (is_held), 0) AS held_units,
    ifnull(sum(units_consumed) FILTER (is_stamped), 0) AS stamped_units,
    ifnull(sum(units_consumed), 0) AS key_units
FROM readings
GROUP BY ALL
