-- Every day of the calendar with the revenue dated on it.
SELECT
    d.*,
    ifnull(sum(mrr_amount_usd), 0) AS subscription_usd, ifnull(sum(daily_amount_usd), 0) AS usage_usd,
    ifnull(sum(revenue_amount_usd), 0) AS services_usd, ifnull(sum(usd), 0) AS total_usd
FROM dim_date AS d
LEFT JOIN revenue_rows ON day = date_day
GROUP BY ALL
