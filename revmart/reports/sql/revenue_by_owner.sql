-- Every charge credited to each ownership row that holds its billing date.
WITH credits AS (
    SELECT f.*, region, owner_name, count(*) OVER (PARTITION BY charge_no) > 1 AS is_shared
    FROM (SELECT *, row_number() OVER () AS charge_no FROM fact_subscriptions) AS f
    LEFT JOIN dim_account_ownership AS o
        ON o.account_id = f.account_id AND valid_from <= billing_month AND billing_month <= valid_to_effective
)
SELECT
    CAST(year(billing_month) AS INTEGER) AS billing_year, region, owner_name,
    count(*) AS credit_count, count(*) FILTER (is_shared) AS shared_credits,
    count(DISTINCT account_id) AS account_count, sum(mrr_amount_usd) AS total_mrr_usd
FROM credits
GROUP BY ALL
