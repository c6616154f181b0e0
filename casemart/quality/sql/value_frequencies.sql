SELECT column_name, value, count(*) AS n, count(*) / (SELECT count(*) FROM notifications) * 100 AS pct,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS position
FROM (UNPIVOT cleaned ON COLUMNS(* EXCLUDE (src_order)) INTO NAME column_name VALUE value)
WHERE NOT regexp_matches(column_name, '^(data_|idade_|bairro)')
GROUP BY column_name, value
