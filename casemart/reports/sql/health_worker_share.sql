SELECT municipality_filter, profissional_saude, count(*) AS n,
    n / sum(n) OVER (PARTITION BY municipality_filter) * 100 AS pct,
    row_number() OVER (PARTITION BY municipality_filter ORDER BY n DESC, profissional_saude)::INT AS position
FROM filtered_facts WHERE sk_paciente IS NOT NULL
GROUP BY municipality_filter, profissional_saude
