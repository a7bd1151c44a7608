-- The services fact as it comes back from CSV, where empty text is null.
SELECT * REPLACE (
    nullif(milestone_id, '') AS milestone_id, nullif(account_id, '') AS account_id,
    nullif(project_name, '') AS project_name, nullif(milestone_name, '') AS milestone_name,
    nullif(currency, '') AS currency
)
FROM fact_services_milestones
