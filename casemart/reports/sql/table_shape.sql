SELECT municipality_filter, count(municipio) AS n_rows, 41 AS n_columns
FROM filters LEFT JOIN raw_rows ON municipality_filter IN ('', upper(municipio))
GROUP BY municipality_filter
