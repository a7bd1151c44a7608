-- Every value of the nine raw tables as a row of its own, with the first column of the row it came from.
WITH cells (table_name, row_id, column_name, raw_value) AS (
    FROM (SELECT 'raw_accounts' AS t, account_key AS id, * FROM raw_accounts)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL FROM (SELECT 'raw_products' AS t, product_id AS id, * FROM raw_products)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL FROM (SELECT 'raw_account_ownership' AS t, ownership_id AS id, * FROM raw_account_ownership)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL FROM (SELECT 'raw_api_keys' AS t, api_key_id AS id, * FROM raw_api_keys)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL FROM (SELECT 'raw_account_products' AS t, bridge_id AS id, * FROM raw_account_products)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL FROM (SELECT 'raw_fx_rates' AS t, rate_id AS id, * FROM raw_fx_rates)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL FROM (SELECT 'raw_subscriptions' AS t, subscription_id AS id, * FROM raw_subscriptions)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL FROM (SELECT 'raw_usage_daily' AS t, usage_id AS id, * FROM raw_usage_daily)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL FROM (SELECT 'raw_services_milestones' AS t, milestone_id AS id, * FROM raw_services_milestones)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (t, id))))
)
SELECT * FROM cells
