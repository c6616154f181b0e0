SELECT *, CASE
        WHEN declared_rows IS NULL THEN 'undeclared'
        WHEN records = declared_rows THEN 'ok'
        WHEN records < declared_rows THEN 'fewer'
        ELSE 'more'
    END AS status
FROM (
    SELECT f.file_id, file_name, declared_rows,
        count(fields) AS records, count(line_no) - count(fields) AS skipped_lines
    FROM csv_files f LEFT JOIN split_lines l ON l.file_id = f.file_id AND line_no > 1
    GROUP BY ALL
)
