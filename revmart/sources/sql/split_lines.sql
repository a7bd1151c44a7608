-- Each delivered line as a list of unquoted fields; null if the line is not well formed.
SELECT
    file_name, line_no,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
        IF(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM csv_lines
