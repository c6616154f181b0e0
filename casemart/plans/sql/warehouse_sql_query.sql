WITH calls (call_no, municipio, evolucao) AS (
    VALUES (1, 'SERRA', 'CURA'), (2, 'ANCHIETA', 'ÓBITO PELO COVID-19'), (3, 'serra', 'CURA'),
        (4, 'SERRA'' OR ''1''=''1', 'CURA')
)
SELECT call_no, count(id_notificacao) AS facts, coalesce(sum(qtd_confirmados), 0)::BIGINT AS confirmed
FROM calls LEFT JOIN located_facts USING (municipio, evolucao)
GROUP BY call_no
