-- Every line's number of fields against its header's.
WITH judged AS (
    SELECT
        file_name, line_no,
        CAST(max(IF(line_no = 1, len(fields), NULL)) OVER (PARTITION BY file_name) AS INTEGER) AS field_count,
        line_no != 1 AND ifnull(len(fields) != field_count, true) AS is_bad
    FROM split_lines
)
SELECT
    file_name, field_count, count(*) FILTER (line_no != 1) AS data_lines, count(*) FILTER (is_bad) AS bad_lines,
    min(line_no) FILTER (is_bad) AS first_bad_line, field_count IS NOT NULL AND bad_lines = 0 AS accepted
FROM judged
GROUP BY file_name, field_count
