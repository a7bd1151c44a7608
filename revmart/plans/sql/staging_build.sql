-- How each date and decimal column converted.
SELECT
    table_name, column_name, count(*) AS row_count,
    count(*) FILTER (typed_value IS NULL) AS null_count,
    count(raw_value) FILTER (typed_value IS NULL) AS failed_count,
    IF(is_date, min(typed_value), arg_min(typed_value, try_cast(typed_value AS DOUBLE))) AS min_value,
    IF(is_date, max(typed_value), arg_max(typed_value, try_cast(typed_value AS DOUBLE))) AS max_value
FROM typed_cells
WHERE is_date OR is_decimal
GROUP BY table_name, column_name, is_date
