-- Every holding, with a closed range.
SELECT
    bridge_id, account_id, product_id, start_date AS effective_from, end_date AS effective_to,
    ifnull(effective_to, DATE '9999-12-31') AS effective_to_effective,
    effective_to IS NULL AS is_active, discount_pct, is_bundled
FROM stg_account_products
