SELECT column_name, value, n, first(value) OVER alike AS usual_value, first(n) OVER alike AS usual_n
FROM (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT cleaned ON COLUMNS(* EXCLUDE (src_order)) INTO NAME column_name VALUE value)
    WHERE NOT regexp_matches(column_name, '^(data_|idade_|bairro)')
    GROUP BY ALL
)
WINDOW alike AS (PARTITION BY column_name, strip_accents(value) ORDER BY n DESC, value)
QUALIFY value <> usual_value
