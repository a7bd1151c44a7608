-- Each milestone once, with its as-of account version and USD amount.
SELECT
    milestone_id, m.account_id, account_key, project_name, milestone_name, completed_date, revenue_amount,
    CAST(revenue_amount * CAST(ifnull(rate, 1) AS DECIMAL(19, 6)) AS DECIMAL(23, 8)) AS revenue_amount_usd,
    m.currency, created_at
FROM (SELECT DISTINCT ON (milestone_id) * FROM stg_services_milestones) AS m
ASOF LEFT JOIN version_starts AS v ON v.account_id = m.account_id AND v.valid_from <= m.completed_date
LEFT JOIN dim_fx_rates_filled AS r ON r.currency = m.currency AND r.rate_date = m.completed_date
