-- Milestones with typed values.
SELECT
    milestone_id,
    account_id,
    trim(r.project_name, ' ') AS project_name,
    trim(r.milestone_name, ' ') AS milestone_name,
    IF(r.completed_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.completed_date AS DATE), NULL)
        AS completed_date,
    try_cast(regexp_extract(r.revenue_amount, '^ *([-+]?[.0-9]+([eE][-+]?\d+)?) *$', 1) AS DECIMAL(12, 2))
        AS revenue_amount,
    currency,
    IF(r.created_at SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(r.created_at AS DATE), NULL) AS created_at
FROM raw_services_milestones AS r
