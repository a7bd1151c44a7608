-- Required values that are null once typed.
SELECT table_name, column_name, row_id, raw_value
FROM typed_cells
JOIN required_columns USING (table_name, column_name)
WHERE typed_value IS NULL
