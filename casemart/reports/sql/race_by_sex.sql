WITH counted AS (FROM filtered_facts WHERE sk_paciente IS NOT NULL)
SELECT municipality_filter, raca_cor, sexo, count(id_notificacao) AS n
FROM (SELECT DISTINCT municipality_filter, raca_cor FROM counted)
JOIN (SELECT DISTINCT municipality_filter, sexo FROM counted) USING (municipality_filter)
LEFT JOIN counted USING (municipality_filter, raca_cor, sexo)
GROUP BY ALL
