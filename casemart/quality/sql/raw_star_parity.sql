SELECT *, (raw_total, raw_confirmed, raw_deaths, raw_recovered)
    = (star_total, star_confirmed, star_deaths, star_recovered) AS agree
FROM (
    SELECT c.municipio,
        count(r.src_order) AS raw_total, count(*) AS star_total,
        count(*) FILTER (upper(r.classificacao) = 'CONFIRMADOS') AS raw_confirmed,
        count(*) FILTER (c.classificacao = 'CONFIRMADOS') AS star_confirmed,
        count(*) FILTER (upper(r.evolucao) = 'ÓBITO PELO COVID-19') AS raw_deaths,
        count(*) FILTER (c.evolucao = 'ÓBITO PELO COVID-19') AS star_deaths,
        count(*) FILTER (upper(r.evolucao) = 'CURA') AS raw_recovered,
        count(*) FILTER (c.evolucao = 'CURA') AS star_recovered
    FROM cleaned c
    LEFT JOIN notifications r
        ON r.src_order = c.src_order AND upper(coalesce(r.municipio, 'Não Informado')) = c.municipio
    GROUP BY c.municipio
)
