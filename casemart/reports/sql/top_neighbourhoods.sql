SELECT municipio, bairro, row_number() OVER (PARTITION BY municipio ORDER BY confirmed DESC, bairro)::INT AS position,
    confirmed, deaths, confirmed / sum(confirmed) OVER (PARTITION BY municipio) * 100 AS pct
FROM (
    SELECT municipio, bairro, sum(qtd_confirmados)::BIGINT AS confirmed, sum(qtd_obitos)::BIGINT AS deaths
    FROM located_facts WHERE 'NÃO INFORMADO' NOT IN (municipio, bairro) GROUP BY ALL
)
QUALIFY position <= 5 AND confirmed > 0
