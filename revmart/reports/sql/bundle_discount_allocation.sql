-- Net revenue grossed up by the discount of the holding in force.
WITH priced AS (
    SELECT f.product_id, is_bundled, ifnull(mrr_amount_usd, 0) AS net, IF(discount_pct < 1, discount_pct, NULL) AS d
    FROM (SELECT *, row_number() OVER () AS charge_no FROM fact_subscriptions) AS f
    LEFT JOIN bridge_account_products AS b
        ON b.account_id = f.account_id AND b.product_id = f.product_id
        AND effective_from <= billing_month AND billing_month <= effective_to_effective
    QUALIFY row_number() OVER (PARTITION BY charge_no ORDER BY effective_from DESC, bridge_id DESC) = 1
)
SELECT
    product_id, is_bundled, count(*) AS row_count, count(*) - count(d) AS unpriced_rows, sum(net) AS net_usd,
    ifnull(fsum(net * (d / (1 - d))), 0) AS discount_usd, net_usd + discount_usd AS list_usd
FROM priced
GROUP BY product_id, is_bundled
