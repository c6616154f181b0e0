WITH counted AS (FROM filtered_facts WHERE tipo_teste_rapido <> 'NÃO INFORMADO')
SELECT municipality_filter, tipo_teste_rapido, resultado_teste_rapido, count(id_notificacao) AS n
FROM (SELECT DISTINCT municipality_filter, tipo_teste_rapido FROM counted)
JOIN (SELECT DISTINCT municipality_filter, resultado_teste_rapido FROM counted) USING (municipality_filter)
LEFT JOIN counted USING (municipality_filter, tipo_teste_rapido, resultado_teste_rapido)
GROUP BY ALL
