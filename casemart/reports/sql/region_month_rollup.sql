SELECT level, if(level >= 1, f.regional_saude, '*') AS regional_saude, if(level >= 2, f.municipio, '*') AS municipio,
    if(level = 3, f.ano_mes, '*') AS ano_mes,
    count(*) AS total, sum(qtd_confirmados)::BIGINT AS confirmed, sum(qtd_obitos)::BIGINT AS deaths,
    sum(qtd_curados)::BIGINT AS recovered, if(confirmed = 0, 0, deaths / confirmed * 100) AS fatality_pct
FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM dated_facts) f
GROUP BY 1, 2, 3, 4
