-- The ten largest accounts of each region and year.
WITH yearly AS (
    SELECT region, CAST(year(month) AS INTEGER) AS year, account_id, sum(total_usd) AS total_usd
    FROM monthly_revenue_conformed
    JOIN (SELECT DISTINCT account_id, region FROM stg_account_ownership WHERE valid_to IS NULL) USING (account_id)
    WHERE month IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
)
SELECT
    region, year,
    CAST(row_number() OVER (PARTITION BY region, year ORDER BY total_usd DESC, account_id) AS INTEGER) AS position,
    account_id, total_usd,
    total_usd / nullif(sum(total_usd) OVER (PARTITION BY region, year), 0) AS region_share
FROM yearly
QUALIFY position <= 10
