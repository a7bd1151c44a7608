-- Ids that repeat.
SELECT table_name, column_name, typed_value AS id_value, count(typed_value) AS row_count
FROM typed_cells
JOIN required_columns USING (table_name, column_name)
WHERE is_id
GROUP BY ALL
HAVING row_count > 1
