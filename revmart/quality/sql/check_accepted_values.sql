-- Values outside their column's list.
SELECT table_name, column_name, raw_value AS bad_value, count(*) AS row_count
FROM raw_cells
JOIN coded_columns USING (table_name, column_name)
WHERE NOT list_contains(accepted, raw_value)
GROUP BY ALL
