-- Every raw value beside its typed value as text. A column's name decides its type.
WITH readable AS (
    SELECT
        *,
        regexp_matches(column_name, '(_at|_date|^valid_from|^valid_to|^billing_month)$') AS is_date,
        column_name IN (
            'base_mrr_usd', 'discount_pct', 'rate', 'mrr_amount', 'revenue_amount', 'units_consumed', 'unit_rate'
        ) AS is_decimal,
        regexp_extract(raw_value, '^ *([-+]?[.0-9]+([eE][-+]?\d+)?) *$', 1) AS digits
    FROM raw_cells
)
SELECT
    * EXCLUDE (digits),
    CASE
        WHEN is_date THEN try_cast(regexp_extract(raw_value, '^\d{4}-\d\d-\d\d$') AS DATE)::VARCHAR
        WHEN column_name = 'base_mrr_usd' THEN try_cast(digits AS DECIMAL(38, 0))::VARCHAR
        WHEN column_name = 'discount_pct' THEN try_cast(digits AS DECIMAL(5, 2))::VARCHAR
        WHEN column_name = 'rate' THEN try_cast(digits AS DECIMAL(10, 6))::VARCHAR
        WHEN column_name = 'units_consumed' THEN try_cast(digits AS DECIMAL(12, 4))::VARCHAR
        WHEN column_name = 'unit_rate' THEN try_cast(digits AS DECIMAL(10, 5))::VARCHAR
        WHEN is_decimal THEN try_cast(digits AS DECIMAL(12, 2))::VARCHAR
        WHEN column_name = 'account_key' THEN try_cast(raw_value AS BIGINT)::VARCHAR
        WHEN column_name = 'is_current' THEN 'recomputed'
        ELSE raw_value
    END AS typed_value
FROM readable
