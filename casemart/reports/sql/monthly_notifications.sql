SELECT municipality_filter, ano_mes, count(*) AS n,
    row_number() OVER (PARTITION BY municipality_filter ORDER BY ano_mes)::INT AS position
FROM filtered_facts WHERE ano_mes IS NOT NULL
GROUP BY municipality_filter, ano_mes
