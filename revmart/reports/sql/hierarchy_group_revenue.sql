-- The three revenue lines per true root and year, with all the rest under UNKNOWN.
SELECT
    IF(chain.status = 'root', top_id, 'UNKNOWN') AS group_id, CAST(year(day) AS INTEGER) AS year,
    ifnull(sum(mrr_amount_usd), 0) AS subscription_usd, ifnull(sum(daily_amount_usd), 0) AS usage_usd,
    ifnull(sum(revenue_amount_usd), 0) AS services_usd, ifnull(sum(usd), 0) AS total_usd,
    count(DISTINCT account_id) AS account_count
FROM revenue_rows
LEFT JOIN hierarchy_chain_audit AS chain USING (account_id)
GROUP BY ALL
