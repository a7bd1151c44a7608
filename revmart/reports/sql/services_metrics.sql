-- The services metrics per completion quarter and project.
SELECT
    year, quarter, project_name, sum(revenue_amount) AS total_services_revenue,
    sum(revenue_amount_usd) AS total_services_revenue_usd, count(*) AS milestone_count
FROM fact_services_milestones
LEFT JOIN dim_date ON date_day = completed_date
GROUP BY ALL
