-- All subtotals by year, segment and product.
SELECT
    grouping(billing_year) = 1 AS all_years, grouping(segment) = 1 AS all_segments,
    grouping(product_id) = 1 AS all_products, billing_year, segment, product_id,
    sum(mrr_amount_usd) AS total_mrr_usd,
    count(*) AS subscription_count, count(DISTINCT account_id) AS distinct_account_count
FROM described_charges
GROUP BY CUBE (billing_year, segment, product_id)
