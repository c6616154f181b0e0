WITH given AS (UNPIVOT notifications ON COLUMNS(* EXCLUDE (src_order)) INTO NAME column_name VALUE raw),
tidied AS (UNPIVOT cleaned ON COLUMNS(* EXCLUDE (src_order)) INTO NAME column_name VALUE clean)
SELECT column_name,
    count(clean) - count(raw) AS null_rows,
    count(*) FILTER (clean = 'NÃO INFORMADO') AS unknown_rows,
    count(*) FILTER (clean <> raw) AS changed_rows,
    count(DISTINCT raw) AS distinct_raw,
    count(DISTINCT clean) AS distinct_clean,
    coalesce(max(length(raw)), 0)::INT AS max_length
FROM (DESCRIBE SELECT * EXCLUDE (src_order) FROM notifications)
LEFT JOIN tidied USING (column_name) LEFT JOIN given USING (column_name, src_order)
GROUP BY column_name
