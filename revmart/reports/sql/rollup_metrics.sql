-- The subtree metrics per ancestor and year.
SELECT
    ancestor_id, year AS billing_year, segment AS segment_current, industry AS industry_current, is_root_ancestor,
    sum(mrr_amount_with_subs) AS total_mrr_with_subs, sum(mrr_amount_usd_with_subs) AS total_mrr_usd_with_subs,
    sum(arr_amount_with_subs) AS total_arr_with_subs, sum(arr_amount_usd_with_subs) AS total_arr_usd_with_subs,
    max(subsidiary_count) AS peak_subsidiary_count
FROM fact_hierarchy_rollup
LEFT JOIN dim_date ON date_day = billing_month
LEFT JOIN current_versions ON account_id = ancestor_id
GROUP BY ALL
