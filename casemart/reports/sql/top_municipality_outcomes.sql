WITH ranked AS (
    SELECT municipality_filter, municipio,
        row_number() OVER (PARTITION BY municipality_filter ORDER BY count(*) DESC, municipio)::INT AS position
    FROM filtered_facts WHERE municipio <> 'NÃO INFORMADO'
    GROUP BY municipality_filter, municipio
),
counted AS (
    FROM filtered_facts JOIN ranked USING (municipality_filter, municipio) WHERE position <= 5 AND evolucao IS NOT NULL
)
SELECT municipality_filter, municipio, evolucao, count(id_notificacao) AS n, position
FROM (SELECT DISTINCT municipality_filter, municipio, position FROM counted)
JOIN (SELECT DISTINCT municipality_filter, evolucao FROM counted) USING (municipality_filter)
LEFT JOIN counted USING (municipality_filter, municipio, evolucao, position)
GROUP BY ALL
