-- The records of accepted files, with each field found by its header name.
WITH headers AS (
    SELECT file_name, [lower(trim(name, ' ')) FOR name IN fields] AS names
    FROM split_lines
    JOIN csv_file_validation USING (file_name)
    WHERE line_no = 1 AND accepted
), records AS (
    SELECT
        file_name, line_no, names,
        [IF(field IN ('', 'None', 'nan', 'NaN', 'NULL'), NULL, field) FOR field IN fields] AS cells
    FROM split_lines
    JOIN headers USING (file_name)
    WHERE line_no != 1
)
SELECT
    file_name, line_no,
    cells[list_position(names, 'milestone_id')] AS milestone_id,
    cells[list_position(names, 'account_id')] AS account_id,
    cells[list_position(names, 'project_name')] AS project_name,
    cells[list_position(names, 'milestone_name')] AS milestone_name,
    cells[list_position(names, 'completed_date')] AS completed_date,
    cells[list_position(names, 'revenue_amount')] AS revenue_amount,
    cells[list_position(names, 'currency')] AS currency,
    cells[list_position(names, 'created_at')] AS created_at
FROM records
