SELECT file_id, line_no, CASE
        WHEN line_text = '' THEN 'empty'
        WHEN fields IS NULL THEN 'broken'
        WHEN len(fields) < len(names) THEN 'short'
        WHEN len(fields) > len(names) THEN 'long'
    END AS fault,
    len(fields)::INT AS n_fields, len(names)::INT AS header_fields, line_text
FROM split_lines JOIN file_headers USING (file_id)
WHERE line_no > 1 AND fault IS NOT NULL
